WITH answers AS (
    SELECT DISTINCT id, owneruserid, created_ts
    FROM dated_posts
    WHERE posttypeid = 2 AND owneruserid IS NOT NULL
),
pauses AS (
    SELECT *, created_ts > lag(created_ts) OVER (PARTITION BY owneruserid ORDER BY created_ts)
                           + INTERVAL 30 MINUTES AS after_pause
    FROM answers
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY owneruserid ORDER BY created_ts)
                  AS session_no
    FROM pauses
)
SELECT owneruserid, min(created_ts) AS session_start, max(created_ts) AS session_end,
       count(*) AS answer_count
FROM numbered
GROUP BY owneruserid, session_no
