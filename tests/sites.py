"""Builders for small test site datasets. All rows, names and malformed lines are synthetic."""

import datetime
import random
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from answerpace.schemas import POST_ATTRIBUTES, TABLES, USER_ATTRIBUTES

START = datetime.datetime(2023, 1, 1, tzinfo=datetime.UTC)
MINUTE, HOUR, DAY = 60, 3_600, 86_400

BAD_DATES = [
    None,
    "",
    "n/a",
    "2023-13-01T00:00:00.000",
    "2023-02-30T00:00:00.000",
    "2023-01-01T24:00:00.000",
    "2023-01-01T00:00:60.000",
    "2023-01-01T00:00:00",
    "2023-01-01T00:00:00.00",
    "2023-01-01T00:00:00.0000",
    "2023-01-01T00:00:00.000Z",
    "2023-01-01 00:00:00.000",
    " 2023-01-01T00:00:00.000",
    "2023-01-01T00:00:00.000\n",
    "2023-1-01T00:00:00.000",
    "٢٠٢٣-01-01T00:00:00.000",
    "0000-01-01T00:00:00.000",
]
_NAMES = [
    None,
    "",
    "null",
    "Ann",
    "ann ",
    "a\tb",
    "a\r\nb",
    'R&D <"x">',
    "￥",
    "😀",
    "é",
]
_LOCATIONS = [None, "", "  ", "Oslo", " OSLO ", "oslo\t", "ΟΔΟΣ", "İzmir", "Köln"]
_TAGS = ["a", "A", "b", "c#", "c++", "d e", "é", "￥", "😀", "f", "g", "h"]
_EDGE_CASE_TAG_LISTS = [None, "", "<>", "<a><a>", "<a><b", "a><b>", "<<c#>>"]
_DELAYS = [
    -DAY,
    -1,
    0,
    1,
    17.9,
    18,
    18.001,
    18.6,
    19,
    60,
    60,
    300,
    301,
    HOUR,
    HOUR + 1,
    40 * DAY,
]


def timestamp_at(seconds):
    """Return the UTC timestamp ``seconds`` after the start of 2023."""
    return START + datetime.timedelta(seconds=seconds)


def at(seconds):
    """Return :func:`timestamp_at` as a string in the site's timestamp format."""
    return timestamp_at(seconds).replace(tzinfo=None).isoformat(timespec="milliseconds")


def question(post_id, seconds, accepted=None, owner=None, **columns):
    row = {
        "id": post_id,
        "posttypeid": 1,
        "acceptedanswerid": accepted,
        "owneruserid": owner,
    }
    return {**row, "creationdate": at(seconds), **columns}


def answer(post_id, seconds, owner=None, parent=None, **columns):
    row = {"id": post_id, "posttypeid": 2, "parentid": parent, "owneruserid": owner}
    return {**row, "creationdate": at(seconds), **columns}


def accepted_pair(pair_id, responder, delay=MINUTE, asked=0, asker=None, **columns):
    """Build a question with ID ``2 * pair_id`` and its accepted answer."""
    return [
        question(2 * pair_id, asked, 2 * pair_id + 1, asker, **columns),
        answer(2 * pair_id + 1, asked + delay, responder, 2 * pair_id),
    ]


def change(change_id, seconds, row, lag=0, is_deleted=False):
    """Build a CDC record with ``row`` as the new state of a post or profile."""
    timestamps = {
        "changed_at": timestamp_at(seconds),
        "received_at": timestamp_at(seconds + lag),
    }
    return {**row, **timestamps, "change_id": change_id, "is_deleted": is_deleted}


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def make_df(spark, name, rows):
    """Create a DataFrame of ``rows`` with table ``name``'s schema; missing columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def write_site(data_dir, **tables):
    """Write every site table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        table = arrow_table(name, tables.get(name, []))
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def messy_tables(seed):
    """Generate all six tables with many nulls, ties, edge cases, malformed rows and duplicates."""
    rng = random.Random(seed)
    user_ids = [-1, 0, 2**40, *range(1, 22)]
    posts = _messy_posts(rng, user_ids)
    users = _messy_users(rng, user_ids[:-2])
    return {
        "posts": posts,
        "users": users,
        "posts_dump": _messy_dump(rng, _inject_noise(rng, posts[40:]), POST_ATTRIBUTES),
        "users_dump": _messy_dump(rng, users, USER_ATTRIBUTES),
        "post_changes": _messy_post_changes(rng, posts),
        "user_changes": _messy_user_changes(rng, user_ids),
    }


def _messy_posts(rng, user_ids):
    authors = [None, None, *[7] * 8, *user_ids]
    posts = []
    for thread in range(260):
        question_id = 10 * thread + rng.choice([0, 0, 2**33, -(2**33)])
        day = rng.choice([-20_000, -1, 70, 180, 181, *[rng.randrange(365)] * 6])
        asked_at = day * DAY + rng.choice(
            [0, 0.9, 30 * MINUTE, DAY - 20, rng.randrange(DAY)]
        )
        answer_ids = range(
            question_id + 1, question_id + 1 + rng.choice([0, 1, 1, 2, 3])
        )
        accepted_id = rng.choice(
            [None, question_id, question_id + 9, *list(answer_ids) * 8]
        )
        tags = "".join(f"<{tag}>" for tag in rng.sample(_TAGS, rng.randint(1, 3)))
        tags = rng.choice([tags] * 5 + [rng.choice(_EDGE_CASE_TAG_LISTS)])
        posts.append(
            question(question_id, asked_at, accepted_id, rng.choice(authors), tags=tags)
        )
        for answer_id in answer_ids:
            delays = [
                rng.choice(_DELAYS),
                rng.randrange(19, 400),
                rng.randrange(3 * DAY),
            ]
            answered_at = asked_at + rng.choice(delays)
            posts.append(
                answer(answer_id, answered_at, rng.choice(authors), question_id)
            )
    posts += (
        accepted_pair(50_000, responder=3, delay=100, asked=DAY, asker=4, tags="<a><b>")
        * 45
    )
    posts.append({"id": 5, "posttypeid": 5, "creationdate": at(500 * DAY)})
    for post in posts:
        post.update(score=rng.choice([None, -3, 0, 1, 8]), body=rng.choice(_NAMES))
    return _inject_noise(rng, posts)


def _messy_users(rng, user_ids):
    users = [
        {
            "id": user_id,
            "reputation": rng.choice([None, -5, 1, 1, 1, 50, 2**60, 2**60 + 1]),
            "creationdate": at(rng.choice([-1, 0, 200 * DAY])),
            "displayname": rng.choice(_NAMES),
            "location": rng.choice(_LOCATIONS),
        }
        for user_id in [None, *user_ids, *user_ids[::3]]
    ]
    return _inject_noise(rng, users)


def _inject_noise(rng, rows):
    """Shuffle rows and inject duplicates, conflicting versions, invalid dates and random nulls."""
    noisy_rows = []
    for row in rows:
        column = rng.choice(list(row))
        variants = [
            [row, row],
            [row, {**row, column: rng.choice(rows).get(column)}],
            [{**row, column: None}],
            [{**row, "creationdate": rng.choice(BAD_DATES)}],
        ]
        noisy_rows += rng.choice(variants) if rng.random() < 0.25 else [row]
    rng.shuffle(noisy_rows)
    return noisy_rows


def _messy_dump(rng, rows, attributes):
    escapes = {'"': "&quot;", "\n": "&#xA;", "\r": "&#13;", "😀": "&#x1F600;"}
    mutations = [
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line[9:],
        lambda line: f"\t{line} \t",
        lambda line: line.replace('"', "'"),
        lambda line: line.replace(
            ' Id="', f' Id="{rng.choice(["+", " ", "x", "9" * 20])}'
        ),
        lambda line: line.replace(
            ' PostTypeId="', f' PostTypeId="{rng.choice(["0", "9" * 10])}'
        ),
        lambda line: line.replace(
            " />", rng.choice([' Id=" "/>', ' Id="20"/>', ' id="3"/>'])
        ),
        lambda line: line.replace(
            " />", rng.choice([' a:b="&" />', ' N="&x;"/>', ' N="Id="/>'])
        ),
    ]
    lines = [
        '\ufeff<?xml version="1.0"?>',
        "<rows>",
        "",
        " \t",
        '<rowset Id="1" />',
        "<row />",
    ]
    for row in rows:
        values = {name: row.get(name.lower()) for name in attributes}
        items = [
            f'{k}="{escape(str(v), escapes)}"'
            for k, v in values.items()
            if v is not None
        ]
        line = f"  <row {' '.join(items)} />"
        lines.append(rng.choice(mutations)(line) if rng.random() < 0.2 else line)
    return [{"line_id": 3 * i, "line": line} for i, line in enumerate(lines)]


def _messy_post_changes(rng, posts):
    targets = [post for post in posts if post["id"] is not None][:90]
    changes = []
    for change_id in range(200):
        post = rng.choice(targets)
        column = rng.choice(
            ["acceptedanswerid", "creationdate", "owneruserid", "posttypeid"]
        )
        updated = {**post, column: rng.choice(posts).get(column)}
        row = rng.choice(
            [updated, updated, {**post, "id": 10**6 + change_id}, {"id": post["id"]}]
        )
        seconds = rng.randrange(12) * 20 * MINUTE
        lag = rng.choice([0, 1, 20 * MINUTE, 5 * HOUR])
        changes += [change(change_id, seconds, row, lag, len(row) == 1)] * rng.choice(
            [1, 1, 1, 2]
        )
    rng.shuffle(changes)
    return changes


def _messy_user_changes(rng, user_ids):
    changes = []
    for change_id in range(400):
        profile = {
            "id": rng.choice([7, 7, 3, rng.choice(user_ids)]),
            "reputation": rng.choice([None, 0, 9, 999, 10**18, *[1_000] * 9]),
            "displayname": rng.choice([None, "", "ann", *["Ann"] * 12]),
        }
        seconds = rng.randrange(0, 360, 10) * DAY + rng.choice(
            [0, 19, 60, HOUR, DAY - 1]
        )
        lag = rng.choice([0, 0, 200 * DAY])
        changes += [change(change_id, seconds, profile, lag)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(changes)
    return changes
