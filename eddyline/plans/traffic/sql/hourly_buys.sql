SELECT date_trunc('hour', ts) AS window_start, hour(ts) AS hour_of_day, count(*) AS buy_cnt
FROM {{behavior_with_watermark}}
WHERE behavior = 'buy'
  AND (watermark IS NULL OR watermark - INTERVAL 5 SECOND < date_trunc('hour', ts) + INTERVAL 3599999 MILLISECOND)
GROUP BY 1, 2
