SELECT * FROM report ORDER BY mean_time_delta, user_id
