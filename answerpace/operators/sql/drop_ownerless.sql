SELECT * FROM pair_rows WHERE owneruserid IS NOT NULL
