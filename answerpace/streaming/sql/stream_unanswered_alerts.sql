SELECT question_id, asked_ts, asked_ts + INTERVAL 60 MINUTES AS deadline_ts
FROM threads
WHERE (answered_ts IS NULL OR answered_ts > deadline_ts)
  AND deadline_ts < (SELECT max(created_ts) FROM dated_posts)
