WITH effective AS (
    SELECT id AS user_id, reputation, displayname, location,
           make_timestamp(epoch_us(changed_at)) AS valid_from
    FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM effective
    WINDOW in_order AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1
         OR reputation IS DISTINCT FROM lag(reputation) OVER in_order
         OR displayname IS DISTINCT FROM lag(displayname) OVER in_order
         OR location IS DISTINCT FROM lag(location) OVER in_order
)
SELECT user_id, row_number() OVER versions AS version_no, reputation, displayname, location,
       valid_from, lead(valid_from) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY user_id ORDER BY valid_from)
