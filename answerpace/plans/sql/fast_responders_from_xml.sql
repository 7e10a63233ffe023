SELECT sum(delay_ms) / (60000 * count(*)) AS mean_time_delta, owneruserid AS user_id,
       max(texts['DisplayName']) AS displayname, count(*) AS answers_count
FROM dumped_delays JOIN dump_rows ON dump_name = 'users' AND integers['Id'] = owneruserid
GROUP BY owneruserid
HAVING count(*) >= 2
ORDER BY mean_time_delta, user_id
