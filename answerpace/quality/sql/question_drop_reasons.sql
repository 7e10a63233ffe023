WITH cases(reason) AS (
    SELECT if(q.acceptedanswerid IS NULL, 'not_accepted', 'answer_missing')
    FROM posts q ANTI JOIN pairs ON q.acceptedanswerid = pairs.answer_id
    WHERE q.posttypeid = 1
    UNION ALL
    SELECT CASE WHEN delay_seconds IS NULL THEN 'bad_date'
                WHEN delay_seconds <= 18 THEN 'too_fast'
                WHEN owneruserid IS NULL THEN 'no_owner'
                WHEN answers_count < 2 THEN 'too_few'
                WHEN owneruserid IN (SELECT id FROM users) THEN 'reported'
                ELSE 'unknown_user'
           END
    FROM pairs LEFT JOIN owners USING (owneruserid)
),
reasons(reason) AS (
    SELECT unnest(['not_accepted', 'answer_missing', 'bad_date', 'too_fast', 'no_owner', 'too_few',
                   'unknown_user', 'reported'])
)
SELECT r.reason, count(c.reason) AS cases,
       count(c.reason) / nullif((SELECT count(*) FROM cases), 0) AS case_share
FROM reasons r LEFT JOIN cases c ON r.reason = c.reason
GROUP BY r.reason
