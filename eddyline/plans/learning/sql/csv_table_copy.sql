SELECT TRY_CAST(part[1] AS DOUBLE) AS sepal_length, TRY_CAST(part[2] AS DOUBLE) AS sepal_width,
       TRY_CAST(part[3] AS DOUBLE) AS petal_length, TRY_CAST(part[4] AS DOUBLE) AS petal_width, part[5] AS category
FROM (SELECT line, split(line, ',') AS part FROM raw_lines WHERE feed = 'flowers')
WHERE regexp_full_match(line, '(-?\d+(\.\d+)?,){4}[^,]*')
