SELECT concat(id, chr(9),
              regexp_replace(displayname, '[\t\r\n]', ' ', 'g'), chr(9),
              regexp_replace(location, '[\t\r\n]', ' ', 'g'), chr(9),
              reputation) AS line
FROM users
