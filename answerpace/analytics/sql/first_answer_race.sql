WITH answers AS (
    SELECT owneruserid, parentid,
           count(DISTINCT id) OVER (PARTITION BY parentid) > 1 AS is_contested,
           created_ts = min(created_ts) OVER (PARTITION BY parentid) AS is_first,
           EXISTS (SELECT 1 FROM dated_posts q
                   WHERE q.posttypeid = 1 AND q.id = a.parentid
                     AND q.acceptedanswerid = a.id) AS won
    FROM dated_posts a
    WHERE posttypeid = 2 AND parentid IS NOT NULL
)
SELECT owneruserid, count(DISTINCT parentid) AS answered,
       count(DISTINCT parentid) FILTER (is_contested) AS contested,
       count(DISTINCT parentid) FILTER (is_contested AND is_first) AS came_first,
       count(DISTINCT parentid) FILTER (is_contested AND won) AS accepted,
       count(DISTINCT parentid) FILTER (is_contested AND is_first AND won) AS first_and_accepted
FROM answers
WHERE owneruserid IS NOT NULL
GROUP BY owneruserid
