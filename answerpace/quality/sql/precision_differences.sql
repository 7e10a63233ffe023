WITH measured AS (
    SELECT owneruserid,
           count(*) FILTER (delay_seconds > 18) AS count_seconds,
           count(*) FILTER (delay_ms > 18000) AS count_millis,
           sum(delay_seconds) FILTER (delay_seconds > 18) / (60 * count_seconds) AS mean_by_seconds,
           sum(delay_ms) FILTER (delay_ms > 18000) / (60000 * count_millis) AS mean_by_millis
    FROM pairs
    WHERE owneruserid IS NOT NULL
    GROUP BY owneruserid
)
SELECT *, count_seconds >= 2 AND count_millis >= 2 AS in_both
FROM measured
WHERE count_seconds >= 2 OR count_millis >= 2
