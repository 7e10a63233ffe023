SELECT * FROM merged_posts
