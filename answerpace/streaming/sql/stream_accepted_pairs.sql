SELECT question_id, answer_id, owneruserid, answer_ts, delay_seconds FROM kept
