"""Test every CLI command using the shared test SparkSession."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from answerpace.cli import main
from answerpace.plans.exchange import send_delays
from answerpace.registry import all_queries
from answerpace.sources.catalog import mount_tables, scratch_database
from answerpace.sources.dumps import export_dump
from answerpace.sources.files import table_path
from tests.comparing import rows


@pytest.fixture(scope="module")
def inputs(spark, messy_site, tmp_path_factory):
    database = mount_tables(spark, messy_site, ["posts", "users"])
    landing_dir = tmp_path_factory.mktemp("landing")
    shutil.copy(table_path(messy_site, "posts"), landing_dir)
    delays_dir = tmp_path_factory.mktemp("delays")
    send_delays(spark.table(f"{database}.posts"), str(delays_dir))
    return {
        "delays": delays_dir,
        "site": messy_site,
        "posts": f"--posts {database}.posts",
        "users": f"--users {database}.users",
        "posts_dump": export_dump(spark, messy_site, "posts_dump"),
        "users_dump": export_dump(spark, messy_site, "users_dump"),
        "database": scratch_database(spark),
        "landing": landing_dir,
    }


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("report-tsv {out} {posts} {users} --many-files", "part-*.txt"),
        ("dump-report {posts_dump} {users_dump} {out} --min-answers 3", "part-*.txt"),
        ("stage-delays {posts_dump} {out}", "part-*"),
        ("send-delays {out} {posts}", "part-*"),
        ("summarize-delays {delays} {out} {users}", "part-*"),
        ("export-posts {out} {posts}", "part-*.txt"),
        ("acceptances {site}/post_changes.parquet {out} {posts}", "part-*.parquet"),
        (
            "load-dumps {posts_dump} {users_dump} {database} {out}",
            "posts/part=quarantined/part-*",
        ),
        ("audit-dumps {posts_dump} {users_dump} {out}", "part-*.parquet"),
        ("split-dates {out} {posts}", "part=rejected/part-*"),
        ("stage-pairs {out} {posts}", "part-*.snappy.parquet"),
        ("sample {out} {posts} --fraction 0.5", "part-*.parquet"),
        (
            "merge-posts {site}/post_changes.parquet {out} {posts}",
            "delta-000001/part-*",
        ),
        (
            "update-report {site}/post_changes.parquet {out} {posts} {users}",
            "report/*1/part-*",
        ),
        (
            "merge-profiles {site}/user_changes.parquet {out}",
            "history/delta-000000/part-*",
        ),
        ("monthly-totals {out} {posts}", "answer_month=2023-07-01/part-*"),
        (
            "monthly-totals {out} {posts} --month 2023-03-12",
            "answer_month=2023-03-01/part-*",
        ),
        ("stream ingest {posts_dump} {out}", "tables/part=posts/part-*"),
        ("stream responders {landing} {out} {users}", "report/delta-000000/part-*"),
        ("query delay_histogram {site} --save {out}", "part-*.parquet"),
    ],
)
def test_command_writes_output_files(inputs, tmp_path, command, written):
    main(command.format(out=tmp_path / "out", **inputs).split())
    assert any(path.stat().st_size for path in (tmp_path / "out").glob(written))


@pytest.mark.parametrize(
    ("model", "column"),
    [
        ("delay", "predicted_log_delay"),
        ("acceptance", "probability"),
        ("routing", "place"),
        ("segments", "segment"),
    ],
)
def test_trained_model_scores_posts(spark, inputs, tmp_path, model, column):
    main(f"train {model} {tmp_path}/model {inputs['posts']}".split())
    main(f"score {model} {tmp_path}/model {tmp_path}/scores {inputs['posts']}".split())
    scores = rows(spark.read.parquet(f"{tmp_path}/scores"), column)
    assert len(set(scores)) > 1 and (None,) not in scores


@pytest.mark.parametrize(
    "command", ["report-sql {posts} {users}", "query top_k {site}"]
)
def test_command_prints_requested_number_of_rows(inputs, capsys, command):
    main([*command.format(**inputs).split(), "--rows", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_report_command_fails_if_table_exists(inputs, capsys):
    command = "report {database}.report {posts} {users}".format(**inputs).split()
    main(command)
    assert "mean_time_delta" in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_list_command_and_readme_include_every_query(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, query in all_queries().items():
        assert name in listing and query.__doc__.splitlines()[0] in listing
        assert f"`{name}`" in readme
