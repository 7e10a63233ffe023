SELECT question_id, answer_id, delay_ms FROM pair_rows
