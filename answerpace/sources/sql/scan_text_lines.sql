SELECT ltrim(line, chr(65279)) AS line FROM posts_dump
