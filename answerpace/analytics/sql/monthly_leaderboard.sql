WITH places AS (
    SELECT answer_month, owneruserid, sum(delay_seconds) / (60 * count(*)) AS mean_time_delta,
           count(*) AS answers_count,
           row_number() OVER (PARTITION BY answer_month ORDER BY mean_time_delta, owneruserid)
               AS place
    FROM kept
    GROUP BY answer_month, owneruserid
    HAVING count(*) >= 2
)
SELECT this.answer_month, CAST(this.place AS INTEGER) AS place, this.owneruserid,
       this.mean_time_delta, this.answers_count, earlier.place AS previous_place
FROM places this LEFT JOIN places earlier
  ON earlier.owneruserid = this.owneruserid
 AND earlier.answer_month + INTERVAL 1 MONTH = this.answer_month
WHERE this.place <= 20
