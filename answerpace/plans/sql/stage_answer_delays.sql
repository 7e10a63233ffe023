SELECT owneruserid, delay_ms FROM dumped_delays
