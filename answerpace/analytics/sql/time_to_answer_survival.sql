WITH waits AS (
    SELECT CAST(year(asked_ts) AS INTEGER) AS asked_year, answered_ts,
           greatest(epoch_ms(coalesce(answered_ts, (SELECT max(created_ts) FROM dated_posts)))
                    - epoch_ms(asked_ts), 0) AS duration
    FROM threads
),
steps AS (
    SELECT asked_year, duration, count(*) AS ending, count(answered_ts) AS answers,
           sum(count(*)) OVER (PARTITION BY asked_year ORDER BY duration DESC) AS at_risk
    FROM waits
    GROUP BY asked_year, duration
),
horizons AS (
    SELECT *, if(duration <= CAST(horizon_minutes AS BIGINT) * 60000, answers, 0) AS in_time
    FROM (SELECT *, unnest([10, 60, 1440, 10080, 43200]) AS horizon_minutes FROM steps)
)
SELECT asked_year, horizon_minutes, CAST(sum(ending) AS BIGINT) AS questions,
       CAST(sum(in_time) AS BIGINT) AS answered, product(1 - in_time / at_risk) AS still_waiting
FROM horizons
GROUP BY asked_year, horizon_minutes
