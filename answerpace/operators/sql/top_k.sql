SELECT owneruserid, answers_count, mean_time_delta
FROM owners
WHERE answers_count >= 2
ORDER BY mean_time_delta, owneruserid
LIMIT 20
