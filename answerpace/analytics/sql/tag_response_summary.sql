WITH demand AS (
    SELECT tag, count(*) AS question_rows
    FROM (SELECT unnest(tag_list) AS tag FROM timed_posts WHERE posttypeid = 1)
    GROUP BY tag
),
supply AS (
    SELECT *, count(*) OVER (PARTITION BY tag, owneruserid) AS responder_pairs FROM kept_by_tag
)
SELECT tag, question_rows, count(owneruserid) AS pair_count,
       count(DISTINCT owneruserid) AS responders,
       quantile_cont(delay_seconds, 0.5) / 60 AS median_minutes,
       max(responder_pairs) / count(owneruserid) AS top_responder_share
FROM demand LEFT JOIN supply USING (tag)
GROUP BY tag, question_rows
