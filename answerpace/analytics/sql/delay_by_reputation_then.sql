WITH reputations AS (
    SELECT id, make_timestamp(epoch_us(changed_at)) AS since, reputation
    FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
)
SELECT CASE WHEN reputation >= 1
            THEN CAST('1' || repeat('0', length(CAST(reputation AS VARCHAR)) - 1) AS BIGINT)
            ELSE 0
       END AS reputation_band,
       count(*) AS pair_count, count(DISTINCT owneruserid) AS responders,
       sum(delay_seconds) / (60 * count(*)) AS mean_time_delta
FROM kept ASOF LEFT JOIN reputations ON owneruserid = id AND answer_ts >= since
GROUP BY reputation_band
