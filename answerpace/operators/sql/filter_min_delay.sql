SELECT * FROM pair_rows WHERE delay_seconds > 18
