WITH measures AS (
    SELECT *, (SELECT max(reputation) FROM users WHERE id = owneruserid) AS reputation,
           (SELECT sum(answer_score) / count(answer_score) FROM kept
            WHERE kept.owneruserid = listed.owneruserid) AS mean_score
    FROM listed
),
points(measure, speed, amount) AS (
    SELECT 'reputation', mean_time_delta, dense_rank() OVER (ORDER BY reputation)
    FROM measures WHERE reputation IS NOT NULL
    UNION ALL
    SELECT 'answers_count', mean_time_delta, answers_count FROM measures
    UNION ALL
    SELECT 'mean_score', mean_time_delta, dense_rank() OVER (ORDER BY mean_score)
    FROM measures WHERE mean_score IS NOT NULL
),
ranks AS (
    SELECT measure,
           (rank() OVER by_speed + count(*) OVER by_speed) / 2 AS x,
           (rank() OVER by_amount + count(*) OVER by_amount) / 2 AS y
    FROM points
    WHERE amount IS NOT NULL
    WINDOW by_speed AS (PARTITION BY measure ORDER BY speed),
           by_amount AS (PARTITION BY measure ORDER BY amount)
)
SELECT measure, count(x) AS responders,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM (SELECT unnest(['reputation', 'answers_count', 'mean_score']) AS measure)
LEFT JOIN ranks USING (measure)
GROUP BY measure
