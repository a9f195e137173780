WITH cells AS (
    SELECT msg_id, feed, unnest(range(14, 22)) AS measure, unnest([c14, c15, c16, c17, c18, c19, c20, c21]) AS amount
    FROM ad_impressions
    WHERE feed IN ('history', 'live')
), fitted AS (
    SELECT measure, avg(amount) AS mean, stddev_samp(amount) AS deviation FROM cells WHERE feed = 'history' GROUP BY ALL
), scaled AS (
    SELECT msg_id, feed, list(if(deviation > 0, (amount - mean) / deviation, amount * 0) ORDER BY measure) AS z
    FROM cells
    LEFT JOIN fitted USING (measure)
    GROUP BY ALL
)
SELECT msg_id, feed,
       z[1] AS z14, z[2] AS z15, z[3] AS z16, z[4] AS z17, z[5] AS z18, z[6] AS z19, z[7] AS z20, z[8] AS z21
FROM scaled
