"""Test SequenceFile directory I/O and interoperability with external jobs."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException

from answerpace.plans import exchange
from answerpace.sources import sequence_files
from answerpace.sources.sequence_files import read_records, write_records
from tests.comparing import assert_same_rows, rows
from tests.sites import make_df, accepted_pair

SCHEMA = "key long, value string"


def make_records_df(spark, count, partitions, value):
    return spark.range(count, numPartitions=partitions).selectExpr(
        "id", f"'{value}' AS value"
    )


def read_with_rdd(spark, path):
    return sorted(spark.sparkContext.sequenceFile(str(path)).collect())


def test_files_are_block_compressed_and_round_trip(spark, tmp_path):
    records = [
        (1, None),
        (2**40, ""),
        (-(2**63), 'a\t"😀"\n'),
        (None, "no key"),
        (1, None),
    ]
    df = spark.createDataFrame(records, SCHEMA)
    path = str(tmp_path)
    sequence_files.write_sequence_files(df, path, "key", "value")
    assert_same_rows(
        rows(sequence_files.read_sequence_files(spark, path, df.schema)), records
    )
    header = next(tmp_path.glob("part-*")).read_bytes()
    compression_marker = b"org.apache.hadoop.io.Text\x01\x01"
    assert (
        header.startswith(b"SEQ")
        and compression_marker in header
        and b"SnappyCodec" in header
    )


def test_rdd_reader_sees_only_latest_overwrite(spark, tmp_path):
    for count, partitions, value in [
        (50, 5, "first"),
        (7, 2, "second"),
        (0, 1, "none"),
        (9, 7, "last"),
    ]:
        write_records(
            make_records_df(spark, count, partitions, value),
            str(tmp_path),
            replace=True,
        )
        assert read_with_rdd(spark, tmp_path) == [(key, value) for key in range(count)]


def test_reads_rdd_output_without_python_workers(spark, tmp_path):
    records = [(1, 0.5), (2, -1.0), (2, -1.0)]
    path = str(tmp_path / "theirs")
    spark.sparkContext.parallelize(records, 2).saveAsSequenceFile(path)
    df = read_records(spark, path)
    assert_same_rows(rows(df), records)
    assert "Python" not in df._jdf.rdd().toDebugString()


def test_overwrite_requires_replace_and_rejects_unrelated_files(spark, tmp_path):
    write_records(make_records_df(spark, 3, 1, "first"), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_records(make_records_df(spark, 3, 1, "second"), str(tmp_path))
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(FileExistsError):
        write_records(
            make_records_df(spark, 3, 1, "second"), str(tmp_path), replace=True
        )


def test_failed_overwrite_preserves_existing_records(spark, tmp_path):
    write_records(make_records_df(spark, 1, 1, "first"), str(tmp_path))
    with pytest.raises(Exception, match="cannot hold a null"):
        write_records(
            spark.createDataFrame([(None, "a")], SCHEMA), str(tmp_path), replace=True
        )
    assert rows(read_records(spark, str(tmp_path))) == [(0, "first")]
    assert not list(tmp_path.glob("_staging*"))


def test_partial_overwrite_is_unreadable_until_rerun(spark, tmp_path):
    path = str(tmp_path)
    original_child_names = sequence_files.child_names
    with pytest.raises(FileNotFoundError):
        read_records(spark, path)
    write_records(make_records_df(spark, 2, 2, "first"), path)

    def failing_child_names(session, directory):
        yield from original_child_names(session, directory)[:2]
        if directory != path:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(
        sequence_files, "child_names", failing_child_names
    ), pytest.raises(RuntimeError):
        write_records(make_records_df(spark, 2, 2, "second"), path, replace=True)
    with pytest.raises(FileNotFoundError):
        read_records(spark, path)
    write_records(make_records_df(spark, 1, 1, "third"), path, replace=True)
    assert rows(read_records(spark, path)) == [(0, "third")]


def test_writes_delays_with_long_keys_and_nul_terminated_fields(spark, tmp_path):
    exchange.send_delays(
        make_df(spark, "posts", accepted_pair(1, 7) + accepted_pair(2, 2**40)),
        str(tmp_path),
    )
    assert read_with_rdd(spark, tmp_path) == [
        (7, "P\x0060000\0"),
        (2**40, "P\x0060000\0"),
    ]
    assert b"LongWritable" in next(tmp_path.glob("part-*")).read_bytes()


def test_summarizes_externally_written_delays(spark, tmp_path):
    delays = [
        (7, "P\x0060000\0"),
        (7, "P\x00180000\0"),
        (8, "P\x0030000\0"),
        (9, "P\x0030000\0"),
    ]
    spark.sparkContext.parallelize(delays, 2).saveAsSequenceFile(f"{tmp_path}/delays")
    users = [{"id": 7}, {"id": 8, "displayname": "a\0b"}, {"id": 8}, {"id": 9}]
    users_df = make_df(spark, "users", users)
    exchange.summarize_delays(users_df, f"{tmp_path}/delays", f"{tmp_path}/out")
    expected = [(0.5, "8\0ab\x002\0"), (2.0, "7\0\x002\0")]
    assert read_with_rdd(spark, tmp_path / "out") == expected


def test_summary_rejects_malformed_delay_records(spark, tmp_path):
    write_records(make_records_df(spark, 2, 1, "U"), f"{tmp_path}/delays")
    users_df = make_df(spark, "users", [{"id": 1}])
    with pytest.raises(PySparkException, match="Not a delay record"):
        exchange.summarize_delays(users_df, f"{tmp_path}/delays", f"{tmp_path}/out")
