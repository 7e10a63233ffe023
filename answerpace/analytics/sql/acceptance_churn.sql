SELECT event_kind, count(question_id) AS event_count, count(DISTINCT question_id) AS questions,
       count(DISTINCT question_id)
           / (SELECT nullif(count(DISTINCT id), 0) FROM post_versions
              WHERE posttypeid = 1 AND acceptedanswerid IS NOT NULL) AS question_share,
       avg(shift) / 60000 AS mean_shift_minutes
FROM unnest(['accepted', 'withdrawn', 'moved_slower', 'moved_faster', 'moved_equal',
             'moved_unknown']) AS kinds(event_kind)
LEFT JOIN (
    SELECT question_id, epoch_ms(later.created_ts) - epoch_ms(earlier.created_ts) AS shift,
           CASE WHEN earlier_id IS NULL THEN 'accepted'
                WHEN answer_id IS NULL THEN 'withdrawn'
                WHEN shift > 0 THEN 'moved_slower'
                WHEN shift < 0 THEN 'moved_faster'
                WHEN shift = 0 THEN 'moved_equal'
                ELSE 'moved_unknown'
           END AS event_kind
    FROM acceptance_events
    LEFT JOIN first_times later ON later.id = answer_id AND later.posttypeid = 2
    LEFT JOIN first_times earlier ON earlier.id = earlier_id AND earlier.posttypeid = 2
) USING (event_kind)
GROUP BY event_kind
