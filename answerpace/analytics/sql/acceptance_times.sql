SELECT change_id, question_id, answer_id, changed_at AS accepted_ts,
       CAST(floor(epoch(a.created_ts)) - floor(epoch(q.created_ts)) AS BIGINT) AS answer_seconds,
       CAST(floor(epoch(changed_at)) - floor(epoch(a.created_ts)) AS BIGINT) AS acceptance_seconds
FROM acceptance_events
LEFT JOIN first_times q ON q.id = question_id AND q.posttypeid = 1
LEFT JOIN first_times a ON a.id = answer_id AND a.posttypeid = 2
WHERE answer_id IS NOT NULL
