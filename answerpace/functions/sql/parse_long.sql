SELECT line_id, texts['Id'] AS id_text, integers['Id'] AS id
FROM dump_rows
WHERE dump_name = 'posts'
