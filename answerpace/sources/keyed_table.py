"""Upserts on plain Parquet directories for incrementally updated tables."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerpace.operators.cleaning import union_by_name
from answerpace.operators.lookups import PAGE_SKIPPING_OPTIONS, without_keys
from answerpace.operators.ordering import latest_per_key
from answerpace.sources.files import SUCCESS_MARKER_OPTIONS, is_complete, sink_overwrite
from answerpace.workspace import child_names, touch

_FOLDER = re.compile(r"(?:snapshot|delta|by-\w+)-(\d+)")
_LOG_ENTRY = re.compile(r"(\d+)-after-(-?\d+)")


class KeyedTable:
    """A merge-on-read table: a snapshot plus versioned deltas that upsert or delete rows by key.

    An upsert writes only a delta; reads merge the deltas with the snapshot. A version is committed
    once the log records it with its predecessor, and is immutable from then on. An interrupted job
    therefore leaves the last version readable, and replaying a version is a no-op. Reading a
    version with missing directories raises an error. Concurrent writers are not supported.

    Compaction writes a new snapshot after ``compact_after`` deltas. Older directories are retained
    for readers of earlier versions; :meth:`expirable` lists those that can be deleted.

    Each snapshot has a sorted copy for every column in ``indexes``, which :meth:`find` uses for
    data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 24,
        indexes: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.indexes = list(indexes)

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._log(), default=-1)

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 unless the table exists. Keys may be duplicated or null."""
        if self.version() < 0:
            self._write_snapshot(df.to(self.schema), 0)
            touch(self.spark, self._log_entry(0, -1))

    def upsert(self, version: int, df: DataFrame) -> None:
        """Upsert ``df`` by key, unless the table is already at ``version`` or later.

        ``df`` must have one row per key. If its optional ``is_removed`` column is true, the key is
        deleted instead.
        """
        previous_version = self.version()
        if version <= previous_version:
            return
        _, deltas = self._parts(previous_version)
        is_removed = F.col("is_removed") if "is_removed" in df.columns else F.lit(False)
        metadata_columns = {
            "is_removed": is_removed.eqNullSafe(True),
            "_version": F.lit(version),
        }
        changes = df.withColumns(metadata_columns).to(self._delta_schema())
        self._write(changes.sortWithinPartitions(self.keys), "delta", version)
        touch(self.spark, self._log_entry(version, previous_version))
        if len(deltas) + 1 >= self.compact_after:
            self.compact()

    def replace(self, version: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the subset of rows in ``old_df`` with ``new_df``, writing only the changes."""
        values = F.struct(
            *[name for name in self.schema.names if name not in self.keys]
        )
        joined = old_df.select(*self.keys, values.alias("_old")).join(
            new_df.select(*self.keys, values.alias("_new")), self.keys, "full"
        )
        changes = joined.filter(~F.col("_old").eqNullSafe(F.col("_new")))
        is_removed = F.col("_new").isNull().alias("is_removed")
        self.upsert(version, changes.select(*self.keys, "_new.*", is_removed))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Empty before the first commit."""
        return self._merged("snapshot", F.lit(True), version)

    def find(
        self, column: str, condition: Column, version: int | None = None
    ) -> DataFrame:
        """Read rows as of ``version`` whose ``column`` is non-null and satisfies ``condition``."""
        source = f"by-{column}" if column in self.indexes else "snapshot"
        return self._merged(source, F.isnotnull(column) & condition, version)

    def changes(self, version: int) -> DataFrame:
        """Read the delta written for ``version``, including the ``is_removed`` flag."""
        return self._read("delta", [version], self._delta_schema()).drop("_version")

    def compact(self) -> None:
        """Write the latest version as a snapshot so it can be read without merging deltas."""
        _, deltas = self._parts(None)
        if deltas:
            self._write_snapshot(self.read(max(deltas)), max(deltas))

    def expirable(self, retained_versions: Sequence[int] = ()) -> list[str]:
        """List directories and log entries not required by the latest or any retained version."""
        log = self._log()
        latest = max(log, default=-1)
        required = {self._folder("delta", latest): latest}
        for snapshot, deltas in map(self._parts, [latest, *retained_versions]):
            required |= {
                self._folder(kind, n): n for n in snapshot for kind in self._copies()
            }
            required |= {self._folder("delta", n): n for n in deltas}
        unused = [
            path
            for path, n in self._stored().items()
            if n <= latest and path not in required
        ]
        oldest_required = min(required.values())
        return unused + [
            self._log_entry(n, log[n]) for n in sorted(log) if n < oldest_required
        ]

    def _merged(self, source: str, condition: Column, version: int | None) -> DataFrame:
        snapshot, deltas = self._parts(version)
        base = self._read(source, snapshot, self.schema).filter(condition)
        if not deltas:
            return base
        changes = self._read("delta", deltas, self._delta_schema())
        latest = (
            latest_per_key(changes, self.keys, ["_version"])
            if len(deltas) > 1
            else changes
        )
        upserts = latest.filter(~F.col("is_removed") & condition).select(
            self.schema.names
        )
        if not snapshot:
            return upserts
        return union_by_name(without_keys(base, changes.select(self.keys)), upserts)

    def _parts(self, version: int | None) -> tuple[list[int], list[int]]:
        """Resolve ``version`` to its base snapshot version, if any, and later delta versions."""
        log, deltas = self._log(), []
        current = max(log, default=-1)
        while current >= 0:
            in_range = version is None or current <= version
            if in_range and all(self._has(kind, current) for kind in self._copies()):
                return [current], deltas
            if current not in log or (in_range and not self._has("delta", current)):
                raise FileNotFoundError(
                    f"Version {current} of {self.path} is needed, but is gone"
                )
            if in_range:
                deltas.append(current)
            current = log[current]
        return [], deltas

    def _log(self) -> dict[int, int]:
        """Map each committed version to its predecessor, or to -1 if it has none."""
        entries = map(
            _LOG_ENTRY.fullmatch, child_names(self.spark, f"{self.path}/_log")
        )
        log = {int(entry[1]): int(entry[2]) for entry in entries if entry}
        # An interrupted job leaves at most one uncommitted version; more means the log is missing.
        if not log and len(set(self._stored().values())) > 1:
            raise FileNotFoundError(f"The log of {self.path} is needed, but is gone")
        return log

    def _log_entry(self, version: int, previous_version: int) -> str:
        return f"{self.path}/_log/{version}-after-{previous_version}"

    def _stored(self) -> dict[str, int]:
        """Map each data directory to its version, including incomplete writes."""
        matches = map(_FOLDER.fullmatch, child_names(self.spark, self.path))
        return {f"{self.path}/{match[0]}": int(match[1]) for match in matches if match}

    def _copies(self) -> list[str]:
        return ["snapshot", *[f"by-{column}" for column in self.indexes]]

    def _delta_schema(self) -> StructType:
        return (
            StructType(list(self.schema))
            .add("is_removed", "boolean")
            .add("_version", "long")
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version:06d}"

    def _has(self, kind: str, version: int) -> bool:
        return is_complete(self.spark, self._folder(kind, version))

    def _read(
        self, kind: str, versions: Sequence[int], schema: StructType
    ) -> DataFrame:
        paths = [self._folder(kind, version) for version in versions]
        df = self.spark.read.schema(schema).parquet(*paths)
        # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
        return df if paths else df.limit(0)

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        self._write(df.sortWithinPartitions(self.keys), "snapshot", version)
        snapshot = self._read("snapshot", [version], self.schema)
        for column in self.indexes:
            # Use the row hash as a secondary sort key to spread skewed values across tasks.
            sorted_df = snapshot.filter(F.isnotnull(column)).orderBy(
                column, F.xxhash64(*snapshot.columns)
            )
            self._write(sorted_df, f"by-{column}", version)

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        sink_overwrite(
            df,
            self._folder(kind, version),
            **SUCCESS_MARKER_OPTIONS,
            **PAGE_SKIPPING_OPTIONS,
        )
