"""Test lenient and strict dump parsing against Python's regex engine and XML parser."""

import random
import re
from xml.parsers import expat

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from answerpace.definitions import sql_definitions
from answerpace.functions import xml_rows
from answerpace.plans.queries import dump_to_catalog_report
from answerpace.schemas import POST_ATTRIBUTES, POSTS, USER_ATTRIBUTES, USERS
from answerpace.sources import dumps, queries
from tests.comparing import assert_same_rows, rows, run_sql, sql_rows, to_tuples
from tests.measuring import count_scanned_rows
from tests.sites import make_df, write_site

TEXTS = {"Id": StringType(), "Body": StringType()}
CORRUPT = "corrupt"

# Synthetic cases, some deliberately malformed: (line, leniently parsed Body, decoded Body).
CASES = [
    ('<row Body="a"/>', "a", "a"),
    ('\t <row Body=" a " /> ', " a ", " a "),
    ('<row Body="&amp;lt;&#xA;&#128512;" />', "&amp;lt;&#xA;&#128512;", "&lt;\n😀"),
    ('<row Body="a\tb&#9;" />', "a\tb&#9;", "a b\t"),
    ('<row Body=" " Id="]]>" />', " ", " "),
    ('<row Body="" Id="1" />', "", ""),
    ('<row Id="1" Body="" />', "", ""),
    ('<row Body="a" Body="b" />', "b", CORRUPT),
    ('<row Body="a" body="b" />', "a", "a"),
    ('<row BODY="a" xBody="b" x:Body="c" />', None, None),
    ('<row Id="Body=" Body=" body=\'x\'" />', " body='x'", " body='x'"),
    ("<row Body='a\"b' />", None, 'a"b'),
    ('<row Body = "a" />', None, "a"),
    ('<row Body="a & b" />', "a & b", CORRUPT),
    ('<row Body="&nbsp;" />', "&nbsp;", CORRUPT),
    ('<row Body="&#0;" />', "&#0;", CORRUPT),
    ('<row Body="a" Body="cut sho', "a", CORRUPT),
    ('<row Body="a"><Body>b</Body></row>', "a", "a"),
    ('<row Body="a" /><!-- note -->', "a", "a"),
    ('<row Body="a" /> tail', "a", CORRUPT),
    ('<row Body="a" /><row Body="b" />', "b", CORRUPT),
    ('<row Body="a"></row><row Body="b"></row>', "b", CORRUPT),
]


def parse_lenient(line):
    return dict(re.findall(r'([\w:.-]+)="([^"]*)"', line, re.ASCII))


def parse_strict(line):
    elements = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda _, attributes: elements.append(attributes)
    try:
        # XML 1.0 now allows emoji in names. Expat predates that, so substitute placeholder letters.
        parser.Parse(line.replace("😀", "Ж" * 3), True)
    except expat.ExpatError:
        return None
    return {name: value.replace("Ж" * 3, "😀") for name, value in elements[0].items()}


def cast_value(text, dtype):
    if text is None or dtype == StringType():
        return text
    limit = 2**31 if dtype == IntegerType() else 2**63
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit
    return int(text) if is_valid else None


def decoded_table(data_dir, dump, attributes):
    lines = sql_rows(
        data_dir, f"SELECT line FROM dump_lines WHERE is_row AND dump_name = '{dump}'"
    )
    parsed = [attrs for (line,) in lines if (attrs := parse_strict(line)) is not None]
    return [
        tuple(cast_value(row.get(key), dtype) for key, dtype in attributes.items())
        for row in parsed
    ]


def make_dump_lines_df(spark, lines):
    return make_df(
        spark, "posts_dump", [{"line_id": n, "line": x} for n, x in enumerate(lines)]
    )


def mutated_lines():
    """Generate randomly mutated row lines for fuzz testing."""
    rng = random.Random(0)
    tokens = [
        '"',
        "'",
        "=",
        " ",
        "\t",
        "<",
        ">",
        "/",
        "&",
        "&lt;",
        "😀",
        "é",
        'Id="',
        ' id="7"',
        "",
    ]
    tokens += [
        "\x00",
        "\x0b",
        "\x85",
        "\u2028",
        "\uffff",
        "&#xD800;",
        "&#xFFFE;",
        "&#X41;",
        "--",
    ]
    lines = []
    for _ in range(8_000):
        suffix = rng.choice(CASES)[0].partition("<row ")[2]
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(suffix) + 1)
            suffix = (
                suffix[:pos] + rng.choice(tokens) + suffix[pos + rng.randrange(2) :]
            )
        lines.append(f"<row {suffix}")
    return lines


def test_parses_known_cases(spark):
    lines_df = make_dump_lines_df(spark, [line for line, _, _ in CASES])
    assert rows(dumps.parse_rows(lines_df, TEXTS), "body") == [
        (body,) for _, body, _ in CASES
    ]
    decoded = rows(dumps.decode_rows(lines_df, TEXTS), "body", "corrupt_line")
    assert [CORRUPT if line else body for body, line in decoded] == [
        body for _, _, body in CASES
    ]


def test_lenient_parser_matches_regex_on_mutated_lines(spark):
    lines = mutated_lines()
    expected = [parse_lenient(line) for line in lines]
    attr_maps = rows(dumps.xml_rows_to_map(make_dump_lines_df(spark, lines)), "attrs")
    assert [dict(entries) for (entries,) in attr_maps] == expected
    parsed = rows(
        dumps.parse_rows(make_dump_lines_df(spark, lines), TEXTS), "id", "body"
    )
    assert parsed == [(attrs.get("Id"), attrs.get("Body")) for attrs in expected]


@pytest.mark.parametrize("as_long_lines", [False, True])
def test_strict_parser_matches_expat_on_mutated_lines(
    spark, monkeypatch, as_long_lines
):
    if as_long_lines:
        monkeypatch.setattr(xml_rows, "_LONGEST_ATTRIBUTE", 0)
    lines = mutated_lines()
    decoded = rows(dumps.decode_rows(make_dump_lines_df(spark, lines), TEXTS))
    for line, (row_id, body, corrupt_line) in zip(lines, decoded, strict=True):
        if (attrs := parse_strict(line)) is None:
            assert corrupt_line == line
        else:
            assert (row_id, body, corrupt_line) == (
                attrs.get("Id"),
                attrs.get("Body"),
                None,
            )


def test_long_values_are_not_truncated(spark):
    body = "word&amp;😀" * 200_000
    lines_df = make_dump_lines_df(
        spark, [f"<row Id='1' Body=\"{body}\" />", f'<row Body="{"a" * 10**6}']
    )
    assert rows(dumps.parse_rows(lines_df, TEXTS), "body") == [(body,), (None,)]
    assert rows(dumps.decode_rows(lines_df, TEXTS), "body") == [
        (body.replace("amp;", ""),),
        (None,),
    ]


def test_every_row_line_is_loaded_or_quarantined(spark, tmp_path):
    path = tmp_path / "posts.xml"
    path.write_text(
        "\r\n".join(["<posts>", *[case[0] for case in CASES]]), encoding="utf-8"
    )
    loaded = dumps.load_posts_dump(spark, str(path), str(tmp_path / "posts"))
    assert_same_rows(
        rows(loaded.quarantine), [(c[0],) for c in CASES if c[2] == CORRUPT]
    )
    assert_same_rows(
        rows(loaded.rows, "body"), [(c[2],) for c in CASES if c[2] != CORRUPT]
    )
    assert loaded.rows.schema == POSTS
    ingested_df = dumps.ingest_posts_xml(spark, str(path), decode_entities=True)
    assert_same_rows(rows(ingested_df), rows(loaded.rows))


def test_load_scans_once_and_preserves_null_ids_and_duplicates(spark, tmp_path):
    # Synthetic input; the last line is deliberately malformed.
    lines = ["", "<row />", '<row Id="x" Body="" />', '<row Id="1" />', '<row Id="1']
    path = tmp_path / "posts.xml"
    output = str(tmp_path / "posts")
    path.write_text("\n".join(lines * 2))
    assert (
        count_scanned_rows(
            spark, lambda: dumps.load_posts_dump(spark, str(path), output)
        )
        == 10
    )
    loaded = dumps.load_posts_dump(spark, str(path), output)
    assert_same_rows(
        rows(loaded.rows, "id", "body"), [(None, None), (None, ""), (1, None)] * 2
    )
    assert rows(loaded.quarantine) == [(lines[-1],)] * 2


@pytest.mark.parametrize("site", ["messy_site", "small_site"])
def test_decoded_tables_and_report_match_reference(spark, request, tmp_path, site):
    data_dir = request.getfixturevalue(site)
    posts = decoded_table(data_dir, "posts", POST_ATTRIBUTES)
    users = [
        row
        for row in decoded_table(data_dir, "users", USER_ATTRIBUTES)
        if row[0] is not None
    ]
    assert_same_rows(rows(queries.ingest_posts_xml_decoded(spark, data_dir)), posts)
    assert_same_rows(rows(queries.ingest_users_xml_decoded(spark, data_dir)), users)

    decoded_dir = write_site(
        tmp_path,
        posts=[dict(zip(POSTS.names, row)) for row in posts],
        users=[dict(zip(USERS.names, row)) for row in users],
    )
    expected = to_tuples(run_sql(decoded_dir, sql_definitions()["fast_responders_sql"]))
    assert_same_rows(rows(dump_to_catalog_report(spark, data_dir)), expected)


def test_posts_round_trip_through_xml_export(spark, tmp_path):
    bodies = [
        None,
        "",
        " a'b ",
        '<"&amp;">',
        "\t\n\r\n",
        "\x85\u2028😀",
        "\x00\x1f\uffff",
    ]
    posts = [{}] + [
        {"id": -n, "score": 2**40, "body": body} for n, body in enumerate(bodies)
    ]
    for _ in range(2):
        dumps.write_posts_dump(make_df(spark, "posts", posts), str(tmp_path))
    posts[-1]["body"] = "\ufffd" * 3
    decoded_df = dumps.ingest_posts_xml(spark, str(tmp_path), decode_entities=True)
    assert_same_rows(rows(decoded_df), rows(make_df(spark, "posts", posts)))


def test_export_preserves_null_ids_duplicates_and_boundary_integers(spark, tmp_path):
    duplicate = {"id": -(2**63), "posttypeid": 2**31 - 1, "title": ""}
    data_dir = write_site(
        tmp_path, posts=[{}, {"score": 0, "tags": "<a>"}, duplicate, duplicate]
    )
    expected = [(None, "<row />"), (None, '<row Score="0" Tags="&lt;a&gt;" />')]
    expected += [
        (-(2**63), f'<row Id="{-(2**63)}" PostTypeId="2147483647" Title="" />')
    ] * 2
    assert_same_rows(rows(queries.export_posts_xml(spark, data_dir)), expected)


def test_export_escapes_strings_in_numeric_attributes(spark, tmp_path):
    posts_df = make_df(spark, "posts", [{"id": 1}]).withColumn(
        "SCORE", F.lit('<1 & "2"')
    )
    dumps.write_posts_dump(posts_df, str(tmp_path))
    expected_line = '<row Id="1" Score="&lt;1 &amp; &quot;2&quot;" />'
    assert rows(spark.read.text(str(tmp_path))) == [(expected_line,)]
