SELECT id AS question_id, acceptedanswerid, created_ts AS question_ts
FROM timed_posts
WHERE posttypeid = 1
