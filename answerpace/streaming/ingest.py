"""Streaming ingestion of posts dump files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from answerpace.functions.times import parse_timestamp
from answerpace.functions.xml_rows import is_row_line
from answerpace.schemas import PAIRING_ATTRIBUTES
from answerpace.sources.dumps import with_attributes
from answerpace.streaming.copies import deduplicate_stream
from answerpace.streaming.job import StreamJob

_FIELDS = ("id", "posttypeid", "acceptedanswerid", "owneruserid", "created_ts")
_STORED_SCHEMA = (
    "id bigint, posttypeid int, acceptedanswerid bigint, owneruserid bigint, "
    "created_ts timestamp, line string, part string"
)


class DumpIngest(StreamJob):
    """Appends valid, deduplicated posts from a dump to one table and rejected rows to another.

    Both tables are partitions of a single file sink, so each line is parsed once and a batch
    commits to both atomically.
    """

    def writer(self, source: DataFrame) -> DataStreamWriter:
        is_rejected = F.isnull("id") | F.isnull("posttypeid") | F.isnull("created_ts")
        rows = (
            with_attributes(source.filter(is_row_line("line")), PAIRING_ATTRIBUTES)
            .withColumn("created_ts", parse_timestamp("creationdate"))
            .select(
                *_FIELDS,
                F.when(is_rejected, F.col("line")).alias("line"),
                F.when(is_rejected, "rejects").otherwise("posts").alias("part"),
                # Give each rejected row a unique key so that deduplication never drops it.
                F.when(is_rejected, F.expr("uuid()")).alias("reject_key"),
            )
        )
        rows = deduplicate_stream(rows, [*_FIELDS, "reject_key"]).drop("reject_key")
        return (
            rows.writeStream.format("parquet")
            .partitionBy("part")
            .option("path", self._folder())
        )

    def read(self) -> DataFrame:
        return self._part("posts").select(*_FIELDS)

    def rejects(self) -> DataFrame:
        """Return the raw ``line`` of each row lacking an integer id, integer type or valid date."""
        return self._part("rejects").select("line")

    def _part(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(_STORED_SCHEMA)
            .parquet(self._folder())
            .filter(F.col("part") == name)
        )

    def _folder(self) -> str:
        return f"{self.path}/tables"
