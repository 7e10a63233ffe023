"""A materialized fastest-responder report that is updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.means import TOTAL_TYPE, mean_minutes
from answerpace.maintenance.merged_posts import MergedPosts
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed
from answerpace.operators.lookups import in_ranges, compute_covering_ranges
from answerpace.operators.pairs import kept_pairs, pairing_key
from answerpace.operators.responders import MIN_ANSWERS, delay_stats
from answerpace.operators.threads import is_answer, is_question
from answerpace.operators.users import pick_display_name
from answerpace.schemas import PAIRING_ATTRIBUTES, table_schema
from answerpace.sources.keyed_table import KeyedTable
from answerpace.workspace import materialize, scratch_scope

_TOTALS_SCHEMA = f"owneruserid bigint, delay_total {TOTAL_TYPE}, answers_count bigint"
_REPORT_SCHEMA = "owneruserid bigint, mean_time_delta double, answers_count bigint, displayname string"


class LiveReport:
    """Stores exact totals for all responders and report rows for those who qualify."""

    def __init__(
        self, spark: SparkSession, path: str, min_answers: int = MIN_ANSWERS
    ) -> None:
        keys = ["owneruserid"]
        self.totals = KeyedTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, keys, indexes=keys
        )
        self.report = KeyedTable(spark, f"{path}/report", _REPORT_SCHEMA, keys)
        self.min_answers = min_answers

    def add_pairs(self, version: int, pairs: DataFrame, users: DataFrame) -> None:
        """Apply valid question-answer ``pairs`` as ``version``; a negative weight retracts a pair.

        Only the affected responders are read and upserted. Retries are idempotent: a committed
        version is not counted again, and a partially written version is completed.
        """
        deltas = delay_stats(pairs, "owneruserid").filter(
            (F.col("answers_count") != 0) | (F.col("delay_total") != 0)
        )
        deltas = materialize(deltas, "gains")
        ranges = compute_covering_ranges(deltas.select("owneruserid"))
        old_totals = self.totals.find(
            "owneruserid", in_ranges("owneruserid", ranges), version - 1
        )
        totals = (
            deltas.join(
                old_totals.toDF("owneruserid", "old_total", "old_count"),
                "owneruserid",
                "left",
            )
            .withColumn("delay_total", F.col("delay_total") + F.zeroifnull("old_total"))
            .withColumn(
                "answers_count", F.col("answers_count") + F.zeroifnull("old_count")
            )
        )
        self.totals.upsert(version, totals)

        changed_totals = self.totals.changes(version)
        user_ids = changed_totals.select(F.col("owneruserid").alias("id"))
        candidate_users = users.filter(in_ranges("id", ranges))
        display_names = pick_display_name(
            join_skewed(candidate_users, user_ids, ["id"], "left_semi")
        )
        qualifies = (F.col("answers_count") >= self.min_answers) & F.col(
            "user_id"
        ).isNotNull()
        report_rows = (
            changed_totals.join(
                display_names, F.col("owneruserid") == F.col("user_id"), "left"
            )
            .withColumn("mean_time_delta", mean_minutes("delay_total", "answers_count"))
            .withColumn("is_removed", ~qualifies)
        )
        self.report.upsert(version, report_rows)

    def version(self) -> int:
        """Return the latest fully committed version, or -1 if there is none."""
        return self.report.version()

    def read(self) -> DataFrame:
        """Return the current report, with one row per known user who has enough valid pairs."""
        return self.report.read()


class IncrementalReport:
    """Maintains a :class:`LiveReport` from a change feed of posts.

    Each batch is merged into a narrow copy of the posts, then the report is updated from the merge
    output. A failure between the two steps neither loses nor duplicates changes. The copy is
    indexed on both join keys of a pair, so a batch reads only the key ranges it affects.
    """

    def __init__(self, spark: SparkSession, path: str, users: DataFrame) -> None:
        schema = table_schema(PAIRING_ATTRIBUTES)
        self.posts = MergedPosts(
            spark, f"{path}/posts", schema, ["id", "acceptedanswerid"]
        )
        self.live = LiveReport(spark, path)
        self.users = users

    def create(self, posts: DataFrame) -> None:
        """Initialize the report from ``posts`` as version 0, unless it already exists."""
        self.posts.create(posts)
        self._catch_up()

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of post changes and update the affected responders."""
        self.posts.merge(changes)
        self._catch_up()

    def read(self, since: int = 0) -> DataFrame:
        """Return the current report with each responder's ``previous_count`` at version ``since``."""
        previous_counts = self.live.totals.read(since).select(
            "owneruserid", F.col("answers_count").alias("previous_count")
        )
        return (
            self.live.read()
            .join(previous_counts, "owneruserid", "left")
            .fillna({"previous_count": 0})
        )

    def _catch_up(self) -> None:
        for version in range(self.live.version() + 1, self.posts.table.version() + 1):
            with scratch_scope():
                pairs = (
                    self._pair_changes(version)
                    if version
                    else kept_pairs(self.posts.read(0))
                )
                self.live.add_pairs(version, pairs, self.users)

    def _pair_changes(self, version: int) -> DataFrame:
        """Return the valid pairs ``version`` may affect, plus retractions of their previous state.

        Questions and answers are joined on the answer id. Pairs are recomputed only for ids that
        a changed post referenced before or after the change.
        """

        def with_join_key(posts: DataFrame) -> DataFrame:
            return posts.withColumn("link", pairing_key()).filter(
                F.col("link").isNotNull()
            )

        new_rows = with_join_key(self.posts.written_rows(version))
        changed_ids = self.posts.changed_ids(version)
        stored_rows = with_join_key(
            self.posts.find("id", compute_covering_ranges(changed_ids), version - 1)
        )
        old_rows = join_skewed(stored_rows, changed_ids, ["id"], "left_semi")
        affected_keys = materialize(
            union_by_name(old_rows, new_rows).select("link").distinct(), "links"
        )

        ranges = compute_covering_ranges(affected_keys)
        candidates = union_by_name(
            self.posts.find("id", ranges, version - 1).filter(is_answer()),
            self.posts.find("acceptedanswerid", ranges, version - 1).filter(
                is_question()
            ),
        )
        before = materialize(
            join_skewed(
                with_join_key(candidates), affected_keys, ["link"], "left_semi"
            ),
            "partners",
        )
        after = union_by_name(
            join_skewed(before, changed_ids, ["id"], "left_anti"), new_rows
        )
        return union_by_name(
            kept_pairs(after), kept_pairs(before).withColumn("weight", -F.col("weight"))
        )
