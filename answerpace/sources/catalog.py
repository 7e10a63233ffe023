"""Read, write and register tables in the session catalog."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from answerpace.schemas import TABLES
from answerpace.sources.files import table_path
from answerpace.workspace import qualified_path, scratch_path


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table and normalize its column names to lowercase."""
    df = spark.table(name)
    return df.toDF(*[column.lower() for column in df.columns])


def scan_with_schema(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Read a table with :func:`scan_table` and cast matching columns to the types in ``schema``.

    Tables loaded by other tools often store numbers as strings; invalid values become null.
    Raises ``TypeError`` if an expected string column has another type, since downstream jobs
    would treat all of its dates as malformed.
    """
    df, casts = scan_table(spark, name), {}
    for field in df.schema:
        target_type = (
            schema[field.name].dataType
            if field.name in schema.names
            else field.dataType
        )
        if field.dataType == target_type:
            continue
        if isinstance(target_type, StringType) and not isinstance(
            field.dataType, StringType
        ):
            raise TypeError(
                f"{name}.{field.name} is {field.dataType.simpleString()}, not text"
            )
        casts[field.name] = F.col(field.name).try_cast(target_type)
    return df.withColumns(casts)


def sink_table(df: DataFrame, name: str, mode: str = "errorifexists") -> None:
    """Save ``df`` as a managed table. By default, fail rather than overwrite an existing table."""
    df.write.mode(mode).format("parquet").saveAsTable(name)


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register the Parquet files at ``path`` as an external table, or refresh it if it exists.

    Raises ``ValueError`` if the name is already used by a table at a different location.
    """
    location = qualified_path(spark, path)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, location, "parquet", schema)
    elif _table_location(spark, name) == location:
        spark.catalog.refreshTable(name)
    else:
        raise ValueError(f"The table {name} already exists and is not stored in {path}")


def scratch_database(spark: SparkSession) -> str:
    """Create an empty database in scratch space and return its name."""
    name = f"answerpace_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{path}}",
        path=scratch_path(spark, "database"),
    )
    return name


def mount_tables(spark: SparkSession, data_dir: str, table_names: Sequence[str]) -> str:
    """Create a scratch database of external tables backed by ``data_dir`` and return its name."""
    database = scratch_database(spark)
    for name in table_names:
        register_table(
            spark, f"{database}.{name}", table_path(data_dir, name), TABLES[name]
        )
    return database


@contextmanager
def temporary_view(df: DataFrame) -> Iterator[str]:
    """Register ``df`` as a temporary view, yield its unique name and drop it on exit."""
    name = f"answerpace_{uuid.uuid4().hex}"
    df.createTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)


def _table_location(spark: SparkSession, name: str) -> str | None:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    ).collect()
    locations = [row.data_type for row in details if row.col_name == "Location"]
    return qualified_path(spark, unquote(locations[-1])) if locations else None
