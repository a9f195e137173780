WITH cells AS (
    SELECT part[1] AS row_key, part[2] AS qualifier, last(part[3] ORDER BY arrived_at, msg_id) AS content
    FROM (SELECT *, split(line, chr(9)) AS part FROM raw_lines WHERE feed = 'rating_cells')
    WHERE len(part) = 3 AND part[2] IN ('userId', 'productId', 'score', 'timestamp')
    GROUP BY ALL
), complete AS (
    SELECT row_key, map(list(qualifier ORDER BY qualifier), list(content ORDER BY qualifier)) AS cell
    FROM cells
    GROUP BY row_key
    HAVING count(*) = 4
)
SELECT row_key, cell['userId'] AS user_text, cell['productId'] AS product_text,
       coalesce(TRY_CAST(regexp_extract(cell['score'], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS score,
       cell['timestamp'] AS time_text
FROM complete
