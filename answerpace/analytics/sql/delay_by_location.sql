-- DuckDB lowers letter by letter, so dotted capital I and final sigma are handled first.
WITH places AS (
    SELECT id AS owneruserid,
           coalesce(max(lower(regexp_replace(replace(trim(location, ' '), 'İ', 'i' || chr(775)),
                                             '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))), '') AS place_name
    FROM users
    GROUP BY id
)
SELECT place_name, count(DISTINCT owneruserid) AS responders, count(*) AS pair_count,
       sum(delay_seconds) / (60 * count(*)) AS mean_time_delta
FROM kept JOIN places USING (owneruserid)
GROUP BY place_name
