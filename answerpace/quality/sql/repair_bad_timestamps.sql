SELECT id, creationdate, strftime(repaired_ts, '%Y-%m-%dT%H:%M:%S.%g') AS repaired
FROM repaired_posts
WHERE created_ts IS NULL
