SELECT owneruserid, answers_count, mean_time_delta,
       rank() OVER (ORDER BY mean_time_delta) AS speed_rank,
       percent_rank() OVER (ORDER BY mean_time_delta DESC) AS faster_than
FROM listed
