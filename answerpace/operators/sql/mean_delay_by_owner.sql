SELECT owneruserid, mean_time_delta FROM owners
