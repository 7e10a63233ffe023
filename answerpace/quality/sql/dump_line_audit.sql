WITH verdicts AS (
    SELECT dump_name, line_id,
           CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN NOT is_row THEN 'not_row'
                WHEN NOT regexp_matches(line, '/>[ \t]*$') THEN 'cut_short'
                WHEN regexp_full_match(coalesce(texts['Id'], ''), ' *') THEN 'no_id'
                WHEN integers['Id'] IS NULL THEN 'bad_id'
                WHEN times['CreationDate'] IS NULL THEN 'bad_date'
                WHEN line_id > min(line_id) OVER (PARTITION BY dump_name, integers['Id'])
                    THEN 'repeated_id'
                ELSE 'ok'
           END AS verdict
    FROM dump_lines LEFT JOIN dump_rows USING (dump_name, line_id)
)
SELECT dump_name, verdict, count(*) AS line_count, min(line_id) AS first_line_id
FROM verdicts
GROUP BY dump_name, verdict
