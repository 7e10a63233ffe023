SELECT id,
       '<row'
       || coalesce(array_to_string(list_transform(
              [('Id', id::TEXT), ('PostTypeId', posttypeid::TEXT),
               ('AcceptedAnswerId', acceptedanswerid::TEXT), ('ParentId', parentid::TEXT),
               ('CreationDate', creationdate), ('Score', score::TEXT),
               ('ViewCount', viewcount::TEXT), ('Body', body), ('OwnerUserId', owneruserid::TEXT),
               ('LastEditorUserId', lasteditoruserid::TEXT),
               ('LastEditorDisplayName', lasteditordisplayname), ('LastEditDate', lasteditdate),
               ('LastActivityDate', lastactivitydate), ('Title', title), ('Tags', tags),
               ('AnswerCount', answercount::TEXT), ('CommentCount', commentcount::TEXT),
               ('FavoriteCount', favoritecount::TEXT)],
              lambda item: ' ' || item[1] || '="' || item[2]
                  .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                  .replace('"', '&quot;').replace(chr(9), '&#x9;').replace(chr(10), '&#xA;')
                  .replace(chr(13), '&#xD;')
                  .regexp_replace('[\x00-\x1F\x{FFFE}\x{FFFF}]', chr(65533), 'g') || '"'), ''), '')
       || ' />' AS line
FROM posts
