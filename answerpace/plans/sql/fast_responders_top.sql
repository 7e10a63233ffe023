SELECT CAST(row_number() OVER (ORDER BY mean_time_delta, user_id, displayname NULLS FIRST,
                                        reputation NULLS FIRST) AS INTEGER) AS place,
       user_id, mean_time_delta, answers_count, displayname, reputation
FROM report
QUALIFY place <= 20
