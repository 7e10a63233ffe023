WITH hours AS (
    SELECT CAST(n // 24 + 1 AS INTEGER) AS iso_weekday, CAST(n % 24 AS INTEGER) AS utc_hour
    FROM range(168) AS numbers(n)
)
SELECT iso_weekday, utc_hour, count(delay_seconds) AS pair_count,
       quantile_cont(delay_seconds, 0.5) / 60 AS median_minutes,
       count(*) FILTER (delay_seconds <= 3600) / nullif(pair_count, 0) AS within_hour_share
FROM hours LEFT JOIN kept ON isodow(question_ts) = iso_weekday AND hour(question_ts) = utc_hour
GROUP BY iso_weekday, utc_hour
