WITH grid AS (
    SELECT floor_seconds, unnest([1, 2, 5, 10]) AS min_answers
    FROM (SELECT unnest([0, 18, 60, 300, 3600]) AS floor_seconds)
),
qualified AS (
    SELECT floor_seconds, min_answers, owneruserid, count(*) AS kept_pairs,
           sum(delay_seconds) / (60 * count(*)) AS mean
    FROM grid JOIN pairs ON delay_seconds > floor_seconds
    WHERE owneruserid IN (SELECT id FROM users)
    GROUP BY floor_seconds, min_answers, owneruserid
    HAVING count(*) >= min_answers
)
SELECT floor_seconds, min_answers, count(owneruserid) AS responders,
       CAST(coalesce(sum(kept_pairs), 0) AS BIGINT) AS pair_count,
       first(owneruserid ORDER BY mean, owneruserid) AS fastest_user_id,
       min(mean) AS fastest_mean
FROM grid LEFT JOIN qualified USING (floor_seconds, min_answers)
GROUP BY floor_seconds, min_answers
