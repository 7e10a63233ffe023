"""Tests for writers, keyed tables and scratch storage."""

import shutil
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from answerpace import workspace
from answerpace.session import session_settings
from answerpace.sources.batch_log import BatchLog
from answerpace.sources.files import write_splits
from answerpace.sources.keyed_table import KeyedTable
from answerpace.sources.tsv import read_tsv, sink_tsv
from tests.comparing import assert_same_rows, rows

SCHEMA = "key long, value string"
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.files.maxPartitionBytes": "4096",
}


def local(path):
    return Path(urlparse(path).path)


@pytest.mark.parametrize(("single_file", "files"), [(True, 1), (False, 13)])
def test_tsv_preserves_sort_order_across_partitions(
    spark, tmp_path, single_file, files
):
    df = spark.range(5_000, 0, -1, numPartitions=7)
    path = tmp_path / "out"
    with session_settings(spark, NO_COALESCE_CONF):
        sink_tsv(df, str(path), ["id"], single_file)
        actual = rows(read_tsv(spark, str(path), df.schema))
    parts = sorted(path.glob("part-*"))
    assert len(parts) == files
    assert "".join(part.read_text() for part in parts) == "".join(
        f"{n}\n" for n in range(1, 5_001)
    )
    assert sorted(actual) == [(n, n) for n in range(1, 5_001)]


def test_empty_splits_are_written_as_readable_tables(spark, tmp_path):
    splits = write_splits(
        spark.range(3), str(tmp_path / "out"), F.lit("all"), ["all", "none"]
    )
    assert [split.count() for split in splits] == [3, 0]
    assert spark.read.parquet(str(tmp_path / "out" / "part=none")).columns == ["id"]


@pytest.mark.parametrize("compact_after", [2, 24])
def test_keyed_table_versions(spark, tmp_path, compact_after):
    def make_changes(*records):
        return spark.createDataFrame(records, f"{SCHEMA}, is_removed boolean")

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after)
    assert (table.version(), rows(table.read())) == (-1, [])
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")]
    table.create(spark.createDataFrame(initial_rows, SCHEMA))
    table.upsert(1, make_changes((1, "e", False), (3, "f", None)))
    table.upsert(2, make_changes((1, None, True), (3, None, False), (9, None, True)))
    table.upsert(2, make_changes((2, "a replayed version", False)))
    table.upsert(3, make_changes((1, "g", False)))

    assert_same_rows(rows(table.read(0)), initial_rows)
    assert_same_rows(rows(table.read(2)), [*initial_rows[2:], (3, None)])
    assert_same_rows(rows(table.read()), [*initial_rows[2:], (3, None), (1, "g")])
    assert (tmp_path / "snapshot-000002").exists() == (compact_after == 2)


def test_failed_upsert_leaves_the_last_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    updates = spark.range(4).select(
        F.col("id").alias("key"), F.lit("new").alias("value")
    )
    table.create(updates.withColumn("value", F.lit("old")))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            1, updates.filter(F.assert_true(F.col("key") < 3, "stopped").isNull())
        )
    assert (table.version(), set(rows(table.read(), "value"))) == (0, {("old",)})
    table.upsert(1, updates)
    assert rows(table.read(), "value") == [("new",)] * 4


def create_table_with_four_versions(spark, path, **options):
    table = KeyedTable(spark, str(path), SCHEMA, ["key"], **options)
    table.create(spark.range(10).selectExpr("id AS key", "'loaded' AS value"))
    for version in (1, 2, 5):
        table.upsert(
            version,
            spark.range(1).selectExpr(f"{version} AS key", "'changed' AS value"),
        )
    return table


@pytest.mark.parametrize(
    "lost", ["snapshot-000000", "delta-000002", "delta-000005", "_log"]
)
def test_reading_table_with_missing_directory_raises(spark, tmp_path, lost):
    table = create_table_with_four_versions(spark, tmp_path)
    shutil.rmtree(tmp_path / lost)
    with pytest.raises(FileNotFoundError, match="is gone"):
        table.read()


def test_expiration_preserves_latest_version_and_expired_reads_raise(spark, tmp_path):
    table = create_table_with_four_versions(
        spark, tmp_path, compact_after=2, indexes=["value"]
    )
    latest_rows = rows(table.read())
    assert [local(p).name for p in table.expirable([0])] == [
        "delta-000001",
        "delta-000002",
    ]
    for path in map(Path, table.expirable()):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert_same_rows(rows(table.read()), latest_rows)
    changed = table.find("value", F.col("value") == "changed")
    assert sorted(rows(changed, "key")) == [(1,), (2,), (5,)]
    for version in (0, 1):
        with pytest.raises(FileNotFoundError, match="is gone"):
            table.read(version)


def test_batch_log_appends_idempotently_and_reads_compacted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id long", sorted_by=("id",), fan_in=2)
    assert (log.version(), rows(log.read())) == (-1, [])
    for version in (0, 1, 1, 2, 3, 3, 4):
        log.append(version, spark.range(3 * version, 3 * version + 3, numPartitions=1))
    assert sorted(rows(log.read())) == [(n,) for n in range(15)]
    assert sorted(rows(log.read(2))) == [(n,) for n in range(9)]
    assert len({Path(name).parent for name in log.read().inputFiles()}) == 2
    assert spark.read.parquet(str(tmp_path)).count() == 15
    shutil.rmtree(tmp_path / "batch=2")
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        log.read(2)


def test_release_removes_only_materialized_tables(spark):
    retained, released = (
        workspace.materialize(spark.range(3), name) for name in ("kept", "spent")
    )
    files = [local(df.inputFiles()[0]) for df in (retained, released)]
    workspace.release(
        released,
        released,
        retained.select("id"),
        spark.read.parquet(str(files[0].parent)),
    )
    assert [file.exists() for file in files] == [True, False]


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = local(workspace.scratch_path(spark, "kept")).parent
    with workspace.scratch_scope():
        scoped_dir = local(workspace.scratch_path(spark, "passing")).parent
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()
    assert outer_dir.parent == local(workspace.get_checkpoint_dir(spark))


def make_mock_session(master, conf):
    context = mock.Mock(master=master, getCheckpointDir=lambda: None)
    return mock.Mock(sparkContext=context, conf=conf)


def test_cluster_session_requires_shared_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_mock_session("yarn", {}))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    assert Path(
        workspace.get_checkpoint_dir(make_mock_session("local[2]", {}))
    ).is_dir()
