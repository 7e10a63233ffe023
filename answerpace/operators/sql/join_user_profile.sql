SELECT owneruserid, answers_count, mean_time_delta, user_id, displayname, reputation FROM report
