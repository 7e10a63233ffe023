WITH periods AS (
    SELECT owneruserid, delay_seconds, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([strftime(question_ts, '%Y-%m-%d'), strftime(question_ts, '%Y-%m'),
                   strftime(question_ts, '%Y'), 'all']) AS period_name
    FROM kept
)
SELECT grain, period_name, count(*) AS pair_count, count(DISTINCT owneruserid) AS responders,
       sum(delay_seconds) / (60 * count(*)) AS mean_time_delta,
       quantile_cont(delay_seconds, 0.5) / 60 AS median_minutes
FROM periods
GROUP BY grain, period_name
