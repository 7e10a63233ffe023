SELECT id AS answer_id, created_ts AS answer_ts, owneruserid FROM timed_posts WHERE posttypeid = 2
