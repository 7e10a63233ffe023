SELECT line_id, texts['Id'] AS id, texts['PostTypeId'] AS posttypeid,
       texts['AcceptedAnswerId'] AS acceptedanswerid, texts['CreationDate'] AS creationdate,
       texts['OwnerUserId'] AS owneruserid
FROM dump_rows
WHERE dump_name = 'posts'
