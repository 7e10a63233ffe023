WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(creationdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3}')
                 AND creationdate NOT LIKE '0000%'
                THEN floor(epoch_ms(try_strptime(creationdate, '%Y-%m-%dT%H:%M:%S.%g')) / 1000)
           END AS created
    FROM merged_posts
),
updated AS (
    SELECT a.owneruserid, sum(a.created - q.created) / (60 * count(*)) AS mean_time_delta,
           count(*) AS answers_count
    FROM timed q JOIN timed a ON q.acceptedanswerid = a.id
    WHERE q.posttypeid = 1 AND a.posttypeid = 2 AND a.created - q.created > 18
      AND a.owneruserid IN (SELECT id FROM users)
    GROUP BY a.owneruserid
    HAVING count(*) >= 2
)
SELECT updated.*, coalesce(owners.answers_count, 0) AS previous_count
FROM updated LEFT JOIN owners USING (owneruserid)
