WITH days AS (
    SELECT owneruserid, CAST(answer_ts AS DATE) AS answer_day, count(*) AS day_pairs,
           sum(delay_seconds) AS total
    FROM kept
    GROUP BY ALL
)
SELECT owneruserid, answer_day, day_pairs,
       CAST(sum(day_pairs) OVER recent AS BIGINT) AS window_pairs,
       sum(total) OVER recent / (60 * sum(day_pairs) OVER recent) AS window_mean
FROM days
WINDOW recent AS (PARTITION BY owneruserid ORDER BY answer_day
                  RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
