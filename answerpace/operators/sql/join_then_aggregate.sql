SELECT sum(delay_ms) / (60000 * count(*)) AS mean_time_delta, users.id AS user_id,
       max(displayname) AS displayname, count(*) AS answers_count
FROM pairs JOIN users ON users.id = pairs.owneruserid
WHERE delay_ms > 18000
GROUP BY users.id
