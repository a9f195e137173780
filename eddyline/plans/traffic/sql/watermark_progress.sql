SELECT msg_id, ts,
       watermark - INTERVAL 5 SECOND AS bounded_watermark,
       watermark - INTERVAL 1 MILLISECOND AS ascending_watermark,
       coalesce(ts <= bounded_watermark, false) AS behind_bounded,
       coalesce(ts <= ascending_watermark, false) AS behind_ascending
FROM {{behavior_with_watermark}}
