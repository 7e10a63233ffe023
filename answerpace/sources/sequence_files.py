"""Snappy block-compressed Hadoop SequenceFiles, for exchanging data with jobs outside Spark SQL.

Part files are stored directly in the output directory, so any Hadoop reader can find them, and
directories written by other jobs can be read. Spark has no DataFrame source for this format, and
PySpark's RDD methods would serialize every record through Python. This module calls the Scala
methods instead, so the records never leave the JVM.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerpace.workspace import child_names, get_fs_and_path, path_exists


class _WritableSpec(NamedTuple):
    """The Hadoop Writable class, Spark converter prefix and encoder name for a SQL type."""

    writable: str
    converter: str
    encoder: str


_WRITABLE_SPECS = {
    "boolean": _WritableSpec("BooleanWritable", "boolean", "BOOLEAN"),
    "int": _WritableSpec("IntWritable", "int", "INT"),
    "bigint": _WritableSpec("LongWritable", "long", "LONG"),
    "float": _WritableSpec("FloatWritable", "float", "FLOAT"),
    "double": _WritableSpec("DoubleWritable", "double", "DOUBLE"),
    "string": _WritableSpec("Text", "string", "STRING"),
    "binary": _WritableSpec("BytesWritable", "bytes", "BINARY"),
}
_SNAPPY = "org.apache.hadoop.io.compress.SnappyCodec"
_PART = re.compile(r"part-(\d{5,})")
_UNFINISHED = "_UNFINISHED"


def write_records(records: DataFrame, path: str, replace: bool = False) -> None:
    """Write the two columns of ``records`` as keys and values of the matching Writable types.

    Raises an error on nulls, which these types cannot represent. Also raises if the directory
    already contains data files, unless they are all part files and ``replace`` is set. In that
    case, once all new part files are written, each overwrites the existing file of the same name.
    Other files in the directory are left untouched.
    """
    spark = records.sparkSession
    part_matches = [_PART.fullmatch(name) for name in _data_files(spark, path)]
    if part_matches and not (replace and all(part_matches)):
        raise FileExistsError(f"{path} holds files that this run would not replace")
    fs, staging_path = get_fs_and_path(spark, f"{path}/_staging-{uuid.uuid4().hex}")
    try:
        _save(
            records,
            staging_path.toString(),
            max((int(match[1]) for match in part_matches), default=0) + 1,
        )
        _commit_staged_files(spark, staging_path.toString(), path)
    finally:
        fs.delete(staging_path, True)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory as ``key`` and ``value`` columns, using the types its files declare."""
    files = _data_files(spark, path)
    if not files or path_exists(spark, f"{path}/{_UNFINISHED}"):
        raise FileNotFoundError(f"No complete SequenceFiles are staged at {path}")
    dtypes = _declared_types(spark, f"{path}/{files[0]}")
    jvm = spark._jvm
    converters = _converters(
        jvm.org.apache.spark.WritableConverter, "WritableConverterFn", dtypes
    )
    pair_rdd = spark._jsc.sc().sequenceFile(path, 1, *_class_tags(jvm), *converters)
    jdf = spark._jsparkSession.createDataset(pair_rdd, _encoder(jvm, dtypes)).toDF()
    return DataFrame(jdf, spark).toDF("key", "value")


def write_sequence_files(df: DataFrame, path: str, key: str, *value_cols: str) -> None:
    """Write arbitrary rows, including nulls, as SequenceFiles, overwriting any previous output.

    The key is written as text (empty if null) and the value columns as a single JSON object.
    """
    text_key = F.coalesce(F.col(key).cast("string"), F.lit(""))
    write_records(
        df.select(text_key, F.to_json(F.struct(*value_cols))), path, replace=True
    )


def read_sequence_files(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of :func:`write_sequence_files`. The first field of ``schema`` is the key."""
    key_field, *value_fields = schema.fields
    return (
        read_records(spark, path)
        .select(
            F.col("key").try_cast(key_field.dataType).alias(key_field.name),
            F.from_json("value", StructType(value_fields)).alias("_values"),
        )
        .select(key_field.name, "_values.*")
    )


def _save(records: DataFrame, output_dir: str, min_partitions: int) -> None:
    spark = records.sparkSession
    jvm = records.sparkSession._jvm
    dtypes = [dtype for _, dtype in records.dtypes]
    if len(dtypes) != 2 or not _WRITABLE_SPECS.keys() >= set(dtypes):
        raise TypeError(
            f"Records are two columns of the types {', '.join(_WRITABLE_SPECS)}"
        )
    null_error = F.raise_error("A SequenceFile cannot hold a null")
    validated = records.toDF("key", "value").select(
        [F.coalesce(name, null_error).alias(name) for name in ("key", "value")]
    )
    pair_rdd = getattr(validated._jdf, "as")(_encoder(jvm, dtypes)).javaRDD()
    if (missing_partitions := min_partitions - pair_rdd.getNumPartitions()) > 0:
        pair_rdd = pair_rdd.union(spark._jsc.parallelize([], missing_partitions))
    factories = _converters(
        jvm.org.apache.spark.WritableFactory, "WritableFactory", dtypes
    )
    writer = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        pair_rdd.rdd(), *_class_tags(jvm), *factories
    )
    writer.saveAsSequenceFile(
        output_dir, jvm.scala.Some(jvm.java.lang.Class.forName(_SNAPPY))
    )


def _commit_staged_files(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Move staged files into ``path``. A marker file remains if the commit is interrupted."""
    fs, marker_path = get_fs_and_path(spark, f"{path}/{_UNFINISHED}")
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    fs.create(marker_path, True).close()
    for name in child_names(spark, staging_dir):
        file_context.rename(
            hadoop.Path(f"{staging_dir}/{name}"),
            hadoop.Path(f"{path}/{name}"),
            rename_options,
        )
    fs.delete(marker_path, False)


def _declared_types(spark: SparkSession, file_path: str) -> list[str]:
    fs, hadoop_path = get_fs_and_path(spark, file_path)
    sequence_file_cls = spark._jvm.org.apache.hadoop.io.SequenceFile
    reader = sequence_file_cls.Reader(fs, hadoop_path, fs.getConf())
    try:
        class_names = [reader.getKeyClassName(), reader.getValueClassName()]
    finally:
        reader.close()
    dtype_by_class = {
        f"org.apache.hadoop.io.{spec.writable}": dtype
        for dtype, spec in _WRITABLE_SPECS.items()
    }
    if not dtype_by_class.keys() >= set(class_names):
        raise TypeError(f"{file_path} holds records of {' and '.join(class_names)}")
    return [dtype_by_class[name] for name in class_names]


def _data_files(spark: SparkSession, path: str) -> list[str]:
    """List the entries of a directory, excluding those that Hadoop readers treat as hidden."""
    return [
        name for name in child_names(spark, path) if not name.startswith(("_", "."))
    ]


def _converters(owner, suffix: str, dtypes: list[str]) -> list:
    return [
        getattr(owner, _WRITABLE_SPECS[dtype].converter + suffix)() for dtype in dtypes
    ]


def _encoder(jvm, dtypes: list[str]):
    encoders = jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(
        *[getattr(encoders, _WRITABLE_SPECS[dtype].encoder)() for dtype in dtypes]
    )


def _class_tags(jvm) -> list:
    return [jvm.scala.reflect.ClassTag.AnyRef()] * 2
