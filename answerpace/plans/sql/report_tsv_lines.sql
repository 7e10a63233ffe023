SELECT row_number() OVER (ORDER BY mean_time_delta, user_id, name_field) AS line_no,
       mean_time_delta, user_id, name_field, answers_count
FROM (SELECT *, regexp_replace(coalesce(displayname, ''), '[\t\r\n]', ' ', 'g') AS name_field
      FROM report)
