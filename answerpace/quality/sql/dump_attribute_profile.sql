SELECT dump_name, attr_name, count(*) AS line_count,
       count(*) FILTER (attr_value = '') AS empty_count,
       count(attr_integer) AS integer_count,
       count(attr_ts) AS date_count,
       count(DISTINCT attr_value) AS distinct_count,
       CAST(max(length(attr_value)) AS INTEGER) AS max_length
FROM attributes
GROUP BY dump_name, attr_name
