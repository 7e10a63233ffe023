SELECT integers['Id'] AS id,
       try_cast(integers['PostTypeId'] AS INTEGER) AS posttypeid,
       integers['AcceptedAnswerId'] AS acceptedanswerid,
       integers['ParentId'] AS parentid,
       texts['CreationDate'] AS creationdate,
       integers['Score'] AS score,
       integers['ViewCount'] AS viewcount,
       texts['Body'] AS body,
       integers['OwnerUserId'] AS owneruserid,
       integers['LastEditorUserId'] AS lasteditoruserid,
       texts['LastEditorDisplayName'] AS lasteditordisplayname,
       texts['LastEditDate'] AS lasteditdate,
       texts['LastActivityDate'] AS lastactivitydate,
       texts['Title'] AS title,
       texts['Tags'] AS tags,
       integers['AnswerCount'] AS answercount,
       integers['CommentCount'] AS commentcount,
       integers['FavoriteCount'] AS favoritecount
FROM dump_rows
WHERE dump_name = 'posts'
