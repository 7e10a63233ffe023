SELECT *, (SELECT max(displayname) FROM users WHERE id = owneruserid) AS displayname FROM listed
