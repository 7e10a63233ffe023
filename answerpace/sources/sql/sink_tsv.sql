SELECT row_number() OVER (ORDER BY mean_time_delta, owneruserid) AS line_no,
       owneruserid, mean_time_delta
FROM owners
