SELECT time_str, max(uv) AS uv
FROM {{running_visitor_counts}}
GROUP BY time_str
