"""Declared schemas of the site's tables. Nothing is inferred from data.

A column is named after its dump attribute in lower case. Dates stay text until a job parses
them, so that loading never loses a malformed value.
"""

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of ``posttypeid``. Other types are wiki and moderation pages.
QUESTION = 1
ANSWER = 2

# Attributes of a row in a posts dump, with the type each is loaded as.
POST_ATTRIBUTES: Mapping[str, DataType] = {
    "Id": LongType(),
    "PostTypeId": IntegerType(),
    "AcceptedAnswerId": LongType(),
    "ParentId": LongType(),
    "CreationDate": StringType(),
    "Score": LongType(),
    "ViewCount": LongType(),
    "Body": StringType(),
    "OwnerUserId": LongType(),
    "LastEditorUserId": LongType(),
    "LastEditorDisplayName": StringType(),
    "LastEditDate": StringType(),
    "LastActivityDate": StringType(),
    "Title": StringType(),
    "Tags": StringType(),
    "AnswerCount": LongType(),
    "CommentCount": LongType(),
    "FavoriteCount": LongType(),
}

# Attributes of a row in a users dump, with the type each is loaded as.
USER_ATTRIBUTES: Mapping[str, DataType] = {
    "Id": LongType(),
    "Reputation": LongType(),
    "CreationDate": StringType(),
    "DisplayName": StringType(),
    "LastAccessDate": StringType(),
    "WebsiteUrl": StringType(),
    "Location": StringType(),
    "AboutMe": StringType(),
    "Views": LongType(),
    "UpVotes": LongType(),
    "DownVotes": LongType(),
    "AccountId": LongType(),
}

# The post attributes that pairing a question with its accepted answer needs.
PAIRING_ATTRIBUTES: Mapping[str, DataType] = {
    name: POST_ATTRIBUTES[name]
    for name in ("Id", "PostTypeId", "AcceptedAnswerId", "CreationDate", "OwnerUserId")
}

_CHANGE_STAMP = {
    "change_id": LongType(),
    "changed_at": TimestampType(),
    "received_at": TimestampType(),
}


def table_schema(attributes: Mapping[str, DataType]) -> StructType:
    """The schema of a table that holds ``attributes`` as nullable, lower-case columns."""
    return StructType(
        [StructField(name.lower(), kind) for name, kind in attributes.items()]
    )


POSTS = table_schema(POST_ATTRIBUTES)
USERS = table_schema(USER_ATTRIBUTES)
DUMP_LINES = table_schema({"line_id": LongType(), "line": StringType()})
POST_CHANGES = table_schema(
    {**_CHANGE_STAMP, "is_deleted": BooleanType(), **POST_ATTRIBUTES}
)
USER_CHANGES = table_schema(
    _CHANGE_STAMP
    | {
        name: USER_ATTRIBUTES[name]
        for name in ("Id", "Reputation", "DisplayName", "Location")
    }
)

TABLES: Mapping[str, StructType] = {
    "posts": POSTS,
    "users": USERS,
    "posts_dump": DUMP_LINES,
    "users_dump": DUMP_LINES,
    "post_changes": POST_CHANGES,
    "user_changes": USER_CHANGES,
}
