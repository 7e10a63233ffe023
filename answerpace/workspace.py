"""Scratch space on the cluster's shared storage.

Intermediate tables are written under ``spark.checkpoint.dir``, where every executor can read them,
so they survive executor loss. Each scratch directory has a unique name and is deleted when the
application that created it exits, or earlier by :func:`release` or a :func:`scratch_scope`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list | None] = ContextVar(
    "made_in_scope", default=None
)
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="answerpace-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path ending in ``name``, inside a new directory that is deleted on exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/answerpace-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scoped_dirs := _scoped_scratch_folders.get()) is not None:
        scoped_dirs.append((fs, hadoop_path))
    return f"{fs.makeQualified(hadoop_path).toString()}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside a ``with`` block when it exits.

    This keeps a long-running job from accumulating intermediate data from completed batches.
    DataFrames that read from those directories must not be used after the block.
    """
    scoped_dirs = []
    token = _scoped_scratch_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for fs, hadoop_path in scoped_dirs:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and gives the planner the actual size for choosing join strategies.
    """
    return _store(df, scratch_path(df.sparkSession, name))


def materialize_and_clean_up(compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """:func:`materialize` the result of ``compute``, and delete the scratch data it created."""
    path = scratch_path(SparkSession.active(), name)
    with scratch_scope():
        return _store(compute(), path)


def release(*dfs: DataFrame) -> None:
    """Delete the scratch directories of DataFrames returned by :func:`materialize`; ignore others.

    Use this in loops to free intermediate results that will not be read again.
    """
    for df in dfs:
        if scratch_dir := _scratch_folder_by_df.pop(df, None):
            fs, hadoop_path = get_fs_and_path(df.sparkSession, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`materialize`, this preserves partitions and their order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, for comparing locations."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories. Fail if the file already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_folder_by_df[materialized] = path.rpartition("/")[0]
    return materialized
