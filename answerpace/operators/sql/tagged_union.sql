SELECT 'P' AS source, owneruserid AS user_id, delay_ms, CAST(NULL AS VARCHAR) AS displayname
FROM pairs
WHERE delay_ms > 18000 AND owneruserid IS NOT NULL
UNION ALL
SELECT 'U', id, NULL, displayname FROM users WHERE id IS NOT NULL
