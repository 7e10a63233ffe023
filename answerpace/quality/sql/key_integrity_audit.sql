WITH questions AS (SELECT * FROM posts WHERE posttypeid = 1),
answers AS (SELECT * FROM posts WHERE posttypeid = 2),
problems(problem, key_value, row_count) AS (
    SELECT if(count(DISTINCT p) = 1, 'repeated_post', 'conflicting_post'), id, count(*)
    FROM posts p GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT if(count(DISTINCT u) = 1, 'repeated_user', 'conflicting_user'), id, count(*)
    FROM users u GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'missing_answer', q.acceptedanswerid, count(*)
    FROM questions q ANTI JOIN answers a ON q.acceptedanswerid = a.id GROUP BY ALL
    UNION ALL
    SELECT 'shared_answer', acceptedanswerid, count(*)
    FROM questions GROUP BY ALL HAVING count(DISTINCT id) > 1
    UNION ALL
    SELECT 'missing_question', a.parentid, count(*)
    FROM answers a ANTI JOIN questions q ON a.parentid = q.id GROUP BY ALL
    UNION ALL
    SELECT 'missing_owner', a.owneruserid, count(*)
    FROM answers a ANTI JOIN users u ON a.owneruserid = u.id GROUP BY ALL
)
SELECT * FROM problems WHERE key_value IS NOT NULL
