WITH sign_ups AS (
    SELECT id AS owneruserid, min(try_strptime(creationdate, '%Y-%m-%dT%H:%M:%S.%g')) AS joined
    FROM users
    WHERE regexp_full_match(creationdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3}')
      AND creationdate NOT LIKE '0000%' AND id IS NOT NULL
    GROUP BY id
),
members AS (
    SELECT owneruserid, CAST(date_trunc('month', joined) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sign_ups
    WHERE joined IS NOT NULL
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, answer_month) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT owneruserid) AS responders,
       count(DISTINCT owneruserid) / cohort_size AS active_share,
       sum(delay_seconds) / (60 * count(*)) AS mean_time_delta
FROM kept JOIN members USING (owneruserid)
GROUP BY cohort_month, months_since, cohort_size
