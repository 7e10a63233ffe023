SELECT integers['Id'] AS id,
       integers['Reputation'] AS reputation,
       texts['CreationDate'] AS creationdate,
       texts['DisplayName'] AS displayname,
       texts['LastAccessDate'] AS lastaccessdate,
       texts['WebsiteUrl'] AS websiteurl,
       texts['Location'] AS location,
       texts['AboutMe'] AS aboutme,
       integers['Views'] AS views,
       integers['UpVotes'] AS upvotes,
       integers['DownVotes'] AS downvotes,
       integers['AccountId'] AS accountid
FROM dump_rows
WHERE dump_name = 'users' AND integers['Id'] IS NOT NULL
