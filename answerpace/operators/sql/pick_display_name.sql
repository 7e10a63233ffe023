SELECT id AS user_id, max(displayname) AS displayname FROM users WHERE id IS NOT NULL GROUP BY id
