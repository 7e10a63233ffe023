"""An append-only table with exactly-once writes by batch ID."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answerpace.operators.lookups import PAGE_SKIPPING_OPTIONS
from answerpace.sources.files import SUCCESS_MARKER_OPTIONS, is_complete, sink_overwrite
from answerpace.workspace import child_names

_BATCH = re.compile(r"batch=(\d+)")


class BatchLog:
    """Parquet table partitioned by consecutive ``batch`` IDs from 0. A missing batch is an error.

    If ``sorted_by`` is set, every ``fan_in`` batches are also compacted into a hidden sorted run,
    every ``fan_in`` runs into a larger run, and so on. The original batches are retained. Reads
    then open few directories even as the log grows, and a range filter on the first sort column
    skips most of the data in each.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sorted_by: tuple[str, ...] = (),
        fan_in: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.sorted_by = sorted_by
        self.fan_in = fan_in

    def version(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        matches = map(_BATCH.fullmatch, child_names(self.spark, self.path))
        batch_ids = sorted((int(match[1]) for match in matches if match), reverse=True)
        return next(
            (n for n in batch_ids if is_complete(self.spark, self._folder(n, 1))), -1
        )

    def append(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``version``, unless that batch is already committed."""
        if not is_complete(self.spark, self._folder(version, 1)):
            self._write(df.to(self.schema), self._folder(version, 1))
        end = version + 1
        length = self._run_ending_at(end)
        if not is_complete(self.spark, self._folder(end - length, length)):
            run_df = self._read(self._folders(end - length, end))
            self._write(
                run_df.orderBy(*self.sorted_by), self._folder(end - length, length)
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read all batches up to and including ``version`` (default: latest)."""
        return self._read(
            self._folders(0, (self.version() if version is None else version) + 1)
        )

    def batch(self, version: int) -> DataFrame:
        """Read a single batch."""
        return self._read([self._folder(version, 1)])

    def _folders(self, start: int, end: int) -> list[str]:
        """Return the fewest committed directories that cover the batch range ``[start, end)``."""
        paths = []
        while end > start:
            length = self._run_ending_at(end)
            while length > 1 and not is_complete(
                self.spark, self._folder(end - length, length)
            ):
                length //= self.fan_in
            end -= length
            paths.append(self._folder(end, length))
        return paths

    def _run_ending_at(self, end: int) -> int:
        length = 1
        while self.sorted_by and end % (length * self.fan_in) == 0:
            length *= self.fan_in
        return length

    def _folder(self, start: int, length: int) -> str:
        name = (
            f"batch={start}" if length == 1 else f"_run-{start}-to-{start + length - 1}"
        )
        return f"{self.path}/{name}"

    def _read(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(self, df: DataFrame, path: str) -> None:
        sink_overwrite(df, path, **SUCCESS_MARKER_OPTIONS, **PAGE_SKIPPING_OPTIONS)
