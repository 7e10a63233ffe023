SELECT * EXCLUDE (user_id) FROM report ORDER BY mean_time_delta, owneruserid
