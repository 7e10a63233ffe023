SELECT id, creationdate, created_ts,
       CASE WHEN creationdate IS NULL THEN 'missing'
            WHEN created_ts IS NULL THEN 'malformed'
            ELSE 'usable'
       END AS date_status
FROM timed_posts
