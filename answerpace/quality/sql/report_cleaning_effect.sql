WITH active AS (
    SELECT *,
           CASE WHEN regexp_full_match(lastactivitydate, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3}')
                THEN try_strptime(lastactivitydate, '%Y-%m-%dT%H:%M:%S.%g')
           END AS active_ts
    FROM repaired_posts
    WHERE id IS NOT NULL
),
standing AS (
    SELECT *, floor(epoch_ms(repaired_ts) / 1000) AS created
    FROM active
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY active_ts DESC, posttypeid DESC, acceptedanswerid DESC, repaired_ts DESC,
                 owneruserid DESC
    ) = 1
),
clean AS (
    SELECT a.owneruserid, count(*) AS clean_count,
           sum(a.created - q.created) / (60 * count(*)) AS clean_mean
    FROM standing q JOIN standing a ON q.acceptedanswerid = a.id
    WHERE q.posttypeid = 1 AND a.posttypeid = 2 AND a.created - q.created > 18
      AND a.owneruserid IN (SELECT id FROM users)
    GROUP BY a.owneruserid
    HAVING count(*) >= 2
)
SELECT owneruserid, answers_count AS raw_count, mean_time_delta AS raw_mean, clean_count, clean_mean
FROM listed FULL JOIN clean USING (owneruserid)
WHERE raw_count IS DISTINCT FROM clean_count OR raw_mean IS DISTINCT FROM clean_mean
