SELECT DISTINCT id, try_cast(posttypeid AS INTEGER) AS posttypeid, acceptedanswerid, owneruserid,
       created_ts
FROM dumped_posts
WHERE id IS NOT NULL AND try_cast(posttypeid AS INTEGER) IS NOT NULL AND created_ts IS NOT NULL
