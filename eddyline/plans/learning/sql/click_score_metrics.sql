WITH labelled AS (
    SELECT feed, arrived_at, site_id, click = '1' AS clicked FROM ad_impressions WHERE click IN ('0', '1')
), rates AS (
    SELECT site_id, count_if(clicked) / count(*) AS rate FROM labelled WHERE feed = 'history' GROUP BY site_id
), scored AS (
    SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS own_end, clicked,
           coalesce(rate, 0) AS score
    FROM labelled
    LEFT JOIN rates USING (site_id)
    WHERE feed = 'live'
), covered AS (
    SELECT own_end AS window_end, 'window' AS coverage, clicked, score FROM scored
    UNION ALL
    SELECT window_end, 'all', clicked, score
    FROM scored
    JOIN (SELECT DISTINCT own_end AS window_end FROM scored) ON own_end <= window_end
), ranked AS (
    SELECT *,
           count(*) FILTER (NOT clicked) OVER (PARTITION BY window_end, coverage ORDER BY score)
               - count(*) FILTER (NOT clicked) OVER (PARTITION BY window_end, coverage, score) / 2 AS beaten
    FROM covered
)
SELECT window_end, coverage,
       count(*) FILTER (clicked AND score > 0.5) AS tp, count(*) FILTER (NOT clicked AND score > 0.5) AS fp,
       count(*) FILTER (NOT clicked AND score <= 0.5) AS tn, count(*) FILTER (clicked AND score <= 0.5) AS fn,
       (tp + tn) / count(*) AS accuracy,
       sum(beaten) FILTER (clicked) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM ranked
GROUP BY window_end, coverage
