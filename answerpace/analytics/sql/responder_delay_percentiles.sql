WITH placed AS (
    SELECT owneruserid, delay_seconds,
           row_number() OVER (PARTITION BY owneruserid ORDER BY delay_seconds) AS place,
           count(*) OVER (PARTITION BY owneruserid) AS n,
           quantile_cont(delay_seconds, 0.5) OVER (PARTITION BY owneruserid) AS middle
    FROM kept
)
SELECT owneruserid, count(*) AS answers_count,
       quantile_cont(delay_seconds, 0.5) / 60 AS median_minutes,
       quantile_cont(delay_seconds, 0.9) / 60 AS p90_minutes,
       avg(delay_seconds) FILTER (place > n // 10 AND place <= n - n // 10) / 60 AS trimmed_minutes,
       quantile_cont(abs(delay_seconds - middle), 0.5) / 60 AS mad_minutes
FROM placed
GROUP BY owneruserid
HAVING count(*) >= 2
