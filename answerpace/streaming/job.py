"""Base classes for streaming jobs: storage layout, state settings and exactly-once batches."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from answerpace.session import SHUFFLE_PARTITIONS, session_settings, shuffle_partitions
from answerpace.sources.keyed_table import KeyedTable
from answerpace.workspace import scratch_path, scratch_scope

# Arbitrarily late rows must still be processed, so no job sets a watermark and state is never
# evicted. RocksDB keeps state off-heap, and changelog checkpoints upload only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``, on shared storage.

    Restarting a job with the same ``path`` and source resumes it from its checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(
        self,
        source: DataFrame,
        state_partitions: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``; if omitted, process the available files and stop.

        ``state_partitions`` defaults to the number of shuffle partitions and cannot be changed
        after the first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        num_partitions = str(state_partitions or shuffle_partitions(self.spark))
        settings = {**STATE_SETTINGS, SHUFFLE_PARTITIONS: num_partitions}
        writer = self.writer(source).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        with _START_LOCK, session_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(
        self, source: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input, then return the job's output table."""
        self.start(source, state_partitions).awaitTermination()
        return self.read()

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the job's streaming plan and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""


class BatchJob(StreamJob):
    """A ``foreachBatch`` job that keeps state in its own tables instead of Spark's state store."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._on_batch)

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Process one batch of the source. The last batch may be replayed after a restart."""

    def _on_batch(self, batch: DataFrame, version: int) -> None:
        with scratch_scope():
            self.apply(batch, version)


class UpsertJob(StreamJob):
    """A job that upserts each batch into ``table``, using the batch id as the table version."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, table: KeyedTable) -> None:
        super().__init__(spark, path)
        self.table = table

    def writer(self, source: DataFrame) -> DataStreamWriter:
        stream_writer = self.changes(source).writeStream.outputMode(self.output_mode)
        return stream_writer.foreachBatch(self._on_batch)

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def changes(self, source: DataFrame) -> DataFrame:
        """Return the stream of changes to apply."""

    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply a batch of :meth:`changes`, reading it exactly once and writing ``table`` last."""
        self.table.upsert(version, batch)

    def detach(self, batch: DataFrame) -> DataFrame:
        """Materialize a batch and reload it in the job's session, so it can be read repeatedly.

        A stateful query's own session has adaptive query execution (AQE) disabled, and therefore
        no skew join optimization.
        """
        path = scratch_path(self.spark, "batch")
        batch.write.parquet(path)
        return self.spark.read.schema(batch.schema).parquet(path)

    def _on_batch(self, batch: DataFrame, version: int) -> None:
        if version <= self.table.version():
            # The batch is already committed, but must be consumed for Spark's state to advance.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self.apply(batch, version)
