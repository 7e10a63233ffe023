WITH tag_means AS (
    SELECT tag, sum(delay_seconds) / (60 * count(*)) AS mean FROM kept_by_tag GROUP BY tag
),
combined AS (
    SELECT tag AS tag_a, tag_b, count(*) AS pair_count,
           sum(delay_seconds) / (60 * count(*)) AS mean_time_delta
    FROM (SELECT *, unnest(tag_list) AS tag_b FROM kept_by_tag)
    WHERE tag < tag_b
    GROUP BY tag, tag_b
    HAVING count(*) >= 2
)
SELECT combined.*, mean_time_delta / greatest(a.mean, b.mean) AS slowdown
FROM combined JOIN tag_means a ON a.tag = tag_a JOIN tag_means b ON b.tag = tag_b
