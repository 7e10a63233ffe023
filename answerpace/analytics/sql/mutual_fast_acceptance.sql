WITH favours AS (
    SELECT owneruserid AS responder, asker_id, count(*) AS answered, sum(delay_seconds) AS total
    FROM kept
    WHERE delay_seconds <= 300
    GROUP BY ALL
)
SELECT a.responder AS user_a, b.responder AS user_b,
       a.answered AS a_answered, b.answered AS b_answered,
       (a.total + b.total) / (60 * (a.answered + b.answered)) AS mean_time_delta
FROM favours a JOIN favours b ON a.responder = b.asker_id AND a.asker_id = b.responder
WHERE a.responder < b.responder
