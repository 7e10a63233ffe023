SELECT owneruserid, answer_month, count(*) AS pair_count,
       CAST(sum(kept.delay_seconds) AS BIGINT) AS delay_seconds,
       CAST(sum(count(*)) OVER so_far AS BIGINT) AS pairs_to_date,
       sum(sum(kept.delay_seconds)) OVER so_far / (60 * sum(count(*)) OVER so_far) AS mean_to_date
FROM kept
GROUP BY owneruserid, answer_month
WINDOW so_far AS (PARTITION BY owneruserid ORDER BY answer_month)
