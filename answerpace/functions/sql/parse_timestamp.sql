SELECT id, creationdate, created_ts FROM timed_posts
