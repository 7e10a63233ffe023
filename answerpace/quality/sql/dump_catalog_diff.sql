WITH older AS (
    SELECT id, posttypeid, acceptedanswerid, owneruserid, creationdate FROM dumped_posts
),
newer AS (
    SELECT id, posttypeid, acceptedanswerid, owneruserid, creationdate FROM posts
),
differing AS (
    SELECT DISTINCT id AS post_id
    FROM ((FROM older EXCEPT FROM newer) UNION ALL (FROM newer EXCEPT FROM older))
    WHERE id IS NOT NULL
),
counted AS (
    SELECT post_id,
           (SELECT count(*) FROM older WHERE id = post_id) AS dump_rows,
           (SELECT count(*) FROM newer WHERE id = post_id) AS catalog_rows
    FROM differing
)
SELECT post_id,
       CASE WHEN dump_rows = 0 THEN 'added' WHEN catalog_rows = 0 THEN 'removed' ELSE 'changed'
       END AS difference,
       dump_rows, catalog_rows
FROM counted
