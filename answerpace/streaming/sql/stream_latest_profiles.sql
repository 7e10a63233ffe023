SELECT id AS user_id, reputation, displayname, location,
       make_timestamp(epoch_us(c.changed_at)) AS changed_at, change_id
FROM user_changes c
QUALIFY row_number() OVER (PARTITION BY id ORDER BY c.changed_at DESC, change_id DESC) = 1
