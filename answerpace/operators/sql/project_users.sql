SELECT id AS user_id, displayname, reputation FROM users
