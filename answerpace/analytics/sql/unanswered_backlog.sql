WITH spans AS (
    SELECT CAST(asked_ts AS DATE) AS opens,
           CAST(if(answered_ts < asked_ts, asked_ts, answered_ts) AS DATE) AS closes
    FROM threads
),
days AS (
    SELECT CAST(unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY))
                AS DATE) AS backlog_day
    FROM spans
),
counted AS (
    SELECT backlog_day,
           (SELECT count(*) FROM spans WHERE opens = backlog_day) AS opened,
           (SELECT count(*) FROM spans WHERE closes = backlog_day) AS closed
    FROM days
)
SELECT *, CAST(sum(opened - closed) OVER (ORDER BY backlog_day) AS BIGINT) AS backlog FROM counted
