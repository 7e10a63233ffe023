WITH bucketed AS (
    SELECT delay_seconds,
           CAST(CASE WHEN delay_seconds > 0 THEN pow(2, floor(log2(delay_seconds)))
                     ELSE sign(delay_seconds)
                END AS BIGINT) AS bucket_seconds
    FROM pairs
    WHERE delay_seconds IS NOT NULL
)
SELECT bucket_seconds, count(*) AS pair_count, count(*) FILTER (delay_seconds > 18) AS over_floor,
       sum(count(*)) OVER (ORDER BY bucket_seconds) / sum(count(*)) OVER () AS cumulative_share
FROM bucketed
GROUP BY bucket_seconds
