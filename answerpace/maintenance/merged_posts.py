"""Merge late, duplicate and out-of-order inserts, updates and deletes into the posts table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerpace.maintenance.batches import CHANGE_ORDER
from answerpace.operators.lookups import in_ranges, compute_covering_ranges
from answerpace.operators.ordering import latest_per_key
from answerpace.schemas import POST_CHANGES, POSTS
from answerpace.sources.keyed_table import KeyedTable


class MergedPosts:
    """A posts table that stores the sequence key of the last change applied to each row.

    Deleted posts remain as tombstones with their sequence key. A stale change in a later batch
    therefore cannot overwrite or restore a post, and replaying a batch is idempotent.
    ``columns`` can restrict the table to the post columns that a consumer needs, and ``indexes``
    lists the columns to index for :meth:`find`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType = POSTS,
        indexes: Sequence[str] = (),
    ) -> None:
        self.columns = columns.names
        metadata_fields = [POST_CHANGES[name] for name in (*CHANGE_ORDER, "is_deleted")]
        schema = StructType([*columns, *metadata_fields])
        self.table = KeyedTable(spark, path, schema, ["id"], indexes=indexes)

    def create(self, posts: DataFrame) -> None:
        """Store ``posts`` as version 0, unless the table already exists."""
        null_sequence = {name: F.lit(None) for name in CHANGE_ORDER}
        self.table.create(
            posts.withColumns({**null_sequence, "is_deleted": F.lit(False)})
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert each post's latest change as the next version, skipping stale or replayed ones."""
        version = self.table.version()
        sequence_key = F.struct(*CHANGE_ORDER)
        latest_changes = latest_per_key(
            changes.select(self.table.schema.names), ["id"], CHANGE_ORDER
        )
        # The initial load has no sequence keys, so the first batch has nothing to look up.
        ranges = compute_covering_ranges(changes.select("id")) if version > 0 else []
        applied_changes = (
            self.table.find("id", in_ranges("id", ranges), version)
            .filter(F.col("change_id").isNotNull())
            .select(
                F.col("id").alias("applied_id"), sequence_key.alias("applied_stamp")
            )
        )
        is_stale = [
            F.col("id") == F.col("applied_id"),
            sequence_key <= F.col("applied_stamp"),
        ]
        self.table.upsert(
            version + 1, latest_changes.join(applied_changes, is_stale, "left_anti")
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted posts as of ``version``, which defaults to the latest."""
        return self._live(self.table.read(version))

    def find(
        self, column: str, ranges: list[tuple[int, int]], version: int
    ) -> DataFrame:
        """Return non-deleted posts as of ``version`` with ``column`` in the inclusive ``ranges``."""
        return self._live(self.table.find(column, in_ranges(column, ranges), version))

    def changed_ids(self, version: int) -> DataFrame:
        """Return the ids of the posts inserted, updated or deleted in ``version``."""
        return self.table.changes(version).select("id")

    def written_rows(self, version: int) -> DataFrame:
        """Return the rows written in ``version``, excluding tombstones."""
        return self._live(self.table.changes(version))

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col("is_deleted")).select(self.columns)
