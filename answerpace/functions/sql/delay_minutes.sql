SELECT question_id, answer_id, time_delta FROM pair_rows
