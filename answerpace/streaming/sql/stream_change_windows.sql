WITH changes AS (
    SELECT DISTINCT change_id, id, is_deleted,
           date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS window_start,
           make_timestamp(epoch_us(received_at)) AS received
    FROM post_changes
)
SELECT window_start, count(*) AS change_count, count(DISTINCT id) AS posts_touched,
       count(*) FILTER (is_deleted) AS delete_count,
       count(*) FILTER (received >= window_start + INTERVAL 1 HOUR) AS late_count,
       max(received) AS last_received_at
FROM changes
GROUP BY window_start
