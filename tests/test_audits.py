"""Test the quarantine tables written by the data quality audits."""

from answerpace.quality.dump_audits import audit_lines
from answerpace.quality.repairs import store_by_date_status
from answerpace.sources.files import read_table
from tests.comparing import assert_same_rows, rows
from tests.sites import at


def test_invalid_row_lines_are_quarantined_with_first_error(spark, tmp_path):
    # Synthetic test lines, intentionally malformed.
    date_attr = f'CreationDate="{at(0)}"'
    cases = [
        (" \t", "blank"),
        ("<posts>", "not_row"),
        (f'<row Id="1" {date_attr} />\t', "ok"),
        (f'<row Id="2" {date_attr}', "cut_short"),
        (f'<row Id=" " {date_attr} />', "no_id"),
        ('<row Id="1.5" />', "bad_id"),
        ('<row Id="1" CreationDate="n/a" />', "bad_date"),
        (f'<row Id="+02" {date_attr} />', "repeated_id"),
    ]
    records = [("posts", line_id, *case) for line_id, case in enumerate(cases)]
    lines = spark.createDataFrame(
        [row[:3] for row in records], ["dump_name", "line_id", "line"]
    )
    summary = audit_lines(lines, str(tmp_path / "rejects"))
    assert_same_rows(
        rows(summary), [(dump, status, 1, n) for dump, n, _, status in records]
    )
    assert_same_rows(rows(spark.read.parquet(str(tmp_path / "rejects"))), records[3:])


def test_each_post_is_stored_unchanged_in_exactly_one_table(
    spark, messy_site, tmp_path
):
    posts = read_table(spark, messy_site, "posts")
    usable, rejected = store_by_date_status(posts, str(tmp_path / "posts"))
    assert_same_rows(rows(usable.union(rejected), *posts.columns), rows(posts))
    assert set(rows(usable, "date_status")) == {("usable",)}
    assert set(rows(rejected, "date_status")) == {("missing",), ("malformed",)}
