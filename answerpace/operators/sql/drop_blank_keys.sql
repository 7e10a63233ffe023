SELECT line_id, texts['Id'] AS id
FROM dump_rows
WHERE dump_name = 'users' AND regexp_matches(texts['Id'], '\S')
