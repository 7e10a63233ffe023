WITH older_delays AS (
    SELECT a.owneruserid,
           floor(epoch_ms(a.created_ts) / 1000) - floor(epoch_ms(q.created_ts) / 1000) AS delay
    FROM dumped_posts q JOIN dumped_posts a ON q.acceptedanswerid = a.id
    WHERE q.posttypeid = 1 AND a.posttypeid = 2 AND a.owneruserid IS NOT NULL AND delay > 18
),
older AS (
    SELECT owneruserid, rank() OVER (ORDER BY sum(delay) / count(*)) AS dump_rank
    FROM older_delays
    GROUP BY owneruserid
    HAVING count(*) >= 2
),
newer AS (
    SELECT owneruserid, rank() OVER (ORDER BY mean_time_delta) AS catalog_rank
    FROM owners
    WHERE answers_count >= 2
)
SELECT owneruserid, dump_rank, catalog_rank, dump_rank - catalog_rank AS places_gained
FROM older FULL JOIN newer USING (owneruserid)
