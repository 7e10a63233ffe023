SELECT * FROM pair_rows
