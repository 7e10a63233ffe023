SELECT id, epoch_ms(date_trunc('second', created_ts)) // 1000 AS epoch_seconds,
       date_trunc('second', created_ts) AS whole_second_ts
FROM timed_posts
