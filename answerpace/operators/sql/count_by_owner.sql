SELECT owneruserid, answers_count FROM owners
