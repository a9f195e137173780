SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9_]+')) AS word FROM documents)
GROUP BY word
