SELECT tag,
       CAST(row_number() OVER (PARTITION BY tag ORDER BY sum(delay_seconds) / count(*), owneruserid)
            AS INTEGER) AS place,
       owneruserid, sum(delay_seconds) / (60 * count(*)) AS mean_time_delta,
       count(*) AS answers_count
FROM kept_by_tag
GROUP BY tag, owneruserid
HAVING count(*) >= 2
QUALIFY place <= 20
