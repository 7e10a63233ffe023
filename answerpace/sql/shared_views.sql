WITH timed_posts AS (
    SELECT *,
           CASE WHEN regexp_full_match(creationdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3}')
                 AND creationdate NOT LIKE '0000%'
                THEN try_strptime(creationdate, '%Y-%m-%dT%H:%M:%S.%g')
           END AS created_ts,
           list_distinct(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag_list
    FROM posts
),
repaired_posts AS (
    SELECT *,
           CASE WHEN regexp_full_match(creationdate,
                                       '\s*\d{4}-\d\d-\d\d[T ]\d\d:\d\d:[0-5]\d(\.\d+)?Z?\s*')
                 AND NOT regexp_matches(creationdate, '^\s*0000|[T ]24:')
                THEN date_trunc('millisecond',
                                try_cast(regexp_extract(creationdate, '\d.*\d') AS TIMESTAMP))
           END AS repaired_ts
    FROM timed_posts
),
pairs AS (
    SELECT q.id AS question_id, a.id AS answer_id, a.owneruserid,
           q.created_ts AS question_ts, a.created_ts AS answer_ts,
           epoch_ms(a.created_ts) - epoch_ms(q.created_ts) AS delay_ms,
           CAST(floor(epoch_ms(a.created_ts) / 1000) - floor(epoch_ms(q.created_ts) / 1000)
                AS BIGINT) AS delay_seconds,
           q.owneruserid AS asker_id, a.score AS answer_score, q.tag_list,
           regexp_extract(coalesce(q.tags, ''), '<([^<>]+)>', 1) AS topic
    FROM timed_posts q JOIN timed_posts a ON q.acceptedanswerid = a.id
    WHERE q.posttypeid = 1 AND a.posttypeid = 2
),
pair_rows AS (
    SELECT question_id, answer_id, owneruserid, question_ts, answer_ts, delay_ms, delay_seconds,
           delay_seconds / 60 AS time_delta
    FROM pairs
),
kept AS (
    SELECT *, CAST(date_trunc('month', answer_ts) AS DATE) AS answer_month
    FROM pairs
    WHERE delay_seconds > 18 AND owneruserid IS NOT NULL
),
kept_by_tag AS (
    SELECT *, unnest(tag_list) AS tag FROM kept
),
owners AS (
    SELECT owneruserid, sum(delay_seconds) / (60 * count(*)) AS mean_time_delta,
           count(*) AS answers_count
    FROM kept
    GROUP BY owneruserid
),
listed AS (
    SELECT * FROM owners WHERE answers_count >= 2 AND owneruserid IN (SELECT id FROM users)
),
report AS (
    SELECT owners.*, users.id AS user_id, users.displayname, users.reputation
    FROM owners JOIN users ON users.id = owners.owneruserid
    WHERE answers_count >= 2
),
dated_posts AS (
    SELECT * FROM timed_posts WHERE id IS NOT NULL AND created_ts IS NOT NULL
),
threads AS (
    SELECT question_id, asked_ts,
           (SELECT min(created_ts) FROM dated_posts
            WHERE posttypeid = 2 AND parentid = question_id) AS answered_ts
    FROM (SELECT id AS question_id, min(created_ts) AS asked_ts
          FROM dated_posts WHERE posttypeid = 1 GROUP BY id)
),
merged_posts AS (
    SELECT * FROM posts WHERE NOT EXISTS (SELECT 1 FROM post_changes c WHERE c.id = posts.id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted)
    FROM post_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT is_deleted
),
post_versions AS (
    SELECT id, posttypeid, acceptedanswerid, creationdate FROM posts
    UNION ALL
    SELECT id, posttypeid, acceptedanswerid, creationdate FROM post_changes WHERE NOT is_deleted
),
first_times AS (
    SELECT id, posttypeid, min(try_strptime(creationdate, '%Y-%m-%dT%H:%M:%S.%g')) AS created_ts
    FROM post_versions
    WHERE regexp_full_match(creationdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3}')
      AND creationdate NOT LIKE '0000%'
    GROUP BY id, posttypeid
),
acceptance_events AS (
    SELECT id AS question_id, change_id, changed_at, acceptedanswerid AS answer_id,
           lag(acceptedanswerid, 1, loaded_id)
               OVER (PARTITION BY id ORDER BY changed_at, change_id) AS earlier_id
    FROM (SELECT DISTINCT * FROM post_changes WHERE posttypeid = 1 AND NOT is_deleted)
    LEFT JOIN (SELECT id, max(acceptedanswerid) AS loaded_id
               FROM posts WHERE posttypeid = 1 GROUP BY id) USING (id)
    QUALIFY answer_id IS DISTINCT FROM earlier_id
),
dump_lines AS (
    SELECT *, regexp_matches(line, '^[ \t]*<row ') AS is_row
    FROM (SELECT 'posts' AS dump_name, line_id, line FROM posts_dump
          UNION ALL
          SELECT 'users', line_id, line FROM users_dump)
),
dump_items AS (
    SELECT dump_name, line_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (SELECT *, regexp_extract_all(line, '[\w:.-]+="[^"]*"') AS items
          FROM dump_lines WHERE is_row)
),
attributes AS (
    SELECT *,
           CASE WHEN regexp_full_match(attr_value, '[+-]?[0-9]+')
                THEN try_cast(attr_value AS BIGINT)
           END AS attr_integer,
           CASE WHEN regexp_full_match(attr_value, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3}')
                 AND attr_value NOT LIKE '0000%'
                THEN try_strptime(attr_value, '%Y-%m-%dT%H:%M:%S.%g')
           END AS attr_ts
    FROM (SELECT dump_name, line_id, split_part(item, '=', 1) AS attr_name,
                 arg_max(split_part(item, '"', 2), item_no) AS attr_value
          FROM dump_items GROUP BY ALL)
),
dump_rows AS (
    SELECT dump_name, line_id, texts, integers, times
    FROM dump_lines LEFT JOIN (
        SELECT dump_name, line_id,
               map_from_entries(list((attr_name, attr_value))) AS texts,
               map_from_entries(list((attr_name, attr_integer))) AS integers,
               map_from_entries(list((attr_name, attr_ts))) AS times
        FROM attributes GROUP BY dump_name, line_id
    ) USING (dump_name, line_id)
    WHERE is_row
),
dumped_posts AS (
    SELECT integers['Id'] AS id, integers['PostTypeId'] AS posttypeid,
           integers['AcceptedAnswerId'] AS acceptedanswerid, integers['OwnerUserId'] AS owneruserid,
           texts['CreationDate'] AS creationdate, times['CreationDate'] AS created_ts,
           texts['PostTypeId'] AS type_text
    FROM dump_rows
    WHERE dump_name = 'posts'
),
dumped_delays AS (
    SELECT a.owneruserid, epoch_ms(a.created_ts) - epoch_ms(q.created_ts) AS delay_ms
    FROM dumped_posts q JOIN dumped_posts a ON q.acceptedanswerid = a.id
    WHERE q.type_text = '1' AND a.type_text = '2' AND a.owneruserid IS NOT NULL AND delay_ms > 18000
)
