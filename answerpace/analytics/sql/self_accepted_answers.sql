SELECT owneruserid, count(*) FILTER (is_own) AS own_pairs,
       count(*) FILTER (is_kept AND is_own) AS own_kept,
       count(*) FILTER (is_kept AND NOT is_own) AS other_kept,
       sum(delay_seconds) FILTER (is_kept) / (60 * (own_kept + other_kept)) AS mean_with_own,
       sum(delay_seconds) FILTER (is_kept AND NOT is_own) / (60 * other_kept) AS mean_without_own
FROM (SELECT *, asker_id IS NOT DISTINCT FROM owneruserid AS is_own, delay_seconds > 18 AS is_kept
      FROM pairs WHERE owneruserid IS NOT NULL)
GROUP BY owneruserid
HAVING own_pairs > 0
