"""SCD Type 2 history of user profiles, with a validity interval for each version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.functions.times import SECONDS_PER_DAY, period_number
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed
from answerpace.operators.ordering import latest_per_key
from answerpace.sources.keyed_table import KeyedTable
from answerpace.workspace import materialize, scratch_scope

PROFILE_FIELDS = ("reputation", "displayname", "location")

_PROFILE_SCHEMA = "reputation bigint, displayname string, location string"
_LOG_SCHEMA = (
    f"user_id bigint, changed_at timestamp, change_id bigint, {_PROFILE_SCHEMA}"
)
_HISTORY_SCHEMA = f"user_id bigint, version_no bigint, {_PROFILE_SCHEMA}, valid_from timestamp, valid_to timestamp"


def deduplicate_changes(user_changes: DataFrame) -> DataFrame:
    """Keep the change with the highest ``change_id`` for each ``user_id`` and timestamp."""
    changes = user_changes.select(
        F.col("id").alias("user_id"), "changed_at", "change_id", *PROFILE_FIELDS
    )
    return latest_per_key(changes, ["user_id", "changed_at"], ["change_id"])


def profile_versions(changes: DataFrame) -> DataFrame:
    """Build numbered versions with validity intervals from :func:`deduplicate_changes` output.

    Changes that leave the profile unchanged are skipped. The log is partitioned by user and day,
    so a very active user is spread over many tasks. One summary row per day supplies the state
    that crosses partitions: the initial profile, the number of earlier versions and the start of
    the first version on a later day.
    """
    keys = ["user_id", "day"]
    day_window = Window.partitionBy(*keys).orderBy("changed_at")
    profile_changed = F.col("profile") != F.lag("profile").over(day_window)
    flagged = (
        changes.withColumn("day", period_number("changed_at", SECONDS_PER_DAY))
        .filter(F.isnotnull("user_id") & F.isnotnull("day"))
        .withColumn("profile", F.struct(*PROFILE_FIELDS))
        .withColumn("alters", profile_changed)
    )
    daily_offsets = _daily_version_offsets(
        flagged.groupBy(*keys).agg(
            F.min("changed_at").alias("first_at"),
            F.min_by("profile", "changed_at").alias("first_profile"),
            F.max_by("profile", "changed_at").alias("last_profile"),
            F.count_if("alters").alias("later_versions"),
            F.min(F.when(F.col("alters"), F.col("changed_at"))).alias("first_later_at"),
        )
    )
    # ``alters`` is null for a day's first change, which must be compared with earlier days.
    version_starts = flagged.join(daily_offsets, keys).filter(
        F.coalesce("alters", "first_alters")
    )
    return version_starts.select(
        "user_id",
        (F.col("versions_before") + F.row_number().over(day_window)).alias(
            "version_no"
        ),
        "profile.*",
        F.col("changed_at").alias("valid_from"),
        F.coalesce(F.lead("changed_at").over(day_window), "next_start").alias(
            "valid_to"
        ),
    )


def _daily_version_offsets(daily_summaries: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("day")
    later_days_window = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_alters = ~F.col("first_profile").eqNullSafe(
        F.lag("last_profile").over(user_window)
    )
    version_count = F.col("later_versions") + F.col("first_alters").cast("long")
    first_start = F.coalesce(
        F.when(F.col("first_alters"), F.col("first_at")), "first_later_at"
    )
    return daily_summaries.withColumn("first_alters", first_alters).select(
        "user_id",
        "day",
        "first_alters",
        (F.sum(version_count).over(user_window) - version_count).alias(
            "versions_before"
        ),
        F.min(first_start).over(later_days_window).alias("next_start"),
    )


class ProfileHistory:
    """A persisted profile history that accepts change batches in any order.

    The change log is stored alongside it, because a late-arriving change can turn a logged no-op
    into the start of a new version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = KeyedTable(
            spark, f"{path}/log", _LOG_SCHEMA, ["user_id", "changed_at"]
        )
        self.history = KeyedTable(
            spark, f"{path}/history", _HISTORY_SCHEMA, ["user_id", "version_no"]
        )

    def merge(self, user_changes: DataFrame) -> None:
        """Upsert a batch's new changes into the log, then update the affected users' histories."""
        version = self.log.version() + 1
        logged = self.log.read(version - 1).select(
            *self.log.keys, F.col("change_id").alias("logged_id")
        )
        new_changes = (
            deduplicate_changes(user_changes)
            .join(logged, self.log.keys, "left")
            .filter(
                F.col("logged_id").isNull() | (F.col("change_id") > F.col("logged_id"))
            )
        )
        self.log.upsert(version, new_changes)
        for pending_version in range(self.history.version() + 1, version + 1):
            with scratch_scope():
                self._revise(pending_version)

    def read(self) -> DataFrame:
        """Return one row per version. ``valid_to`` is exclusive, and null for current versions."""
        return self.history.read()

    def _revise(self, version: int) -> None:
        """Recompute each affected user's history from their earliest new change onward.

        The version valid just before that cutoff is replayed as a change, and numbering continues
        from it. Older versions are left unchanged.
        """
        keys = ["user_id"]
        new_changes = self.log.changes(version)
        cutoffs = new_changes.groupBy(keys).agg(F.min("changed_at").alias("cut"))
        cutoff = F.col("cut")
        changes = join_skewed(self.log.read(version), cutoffs, keys).filter(
            F.col("changed_at") >= cutoff
        )
        old_versions = join_skewed(
            self.history.read(version - 1), cutoffs, keys
        ).filter(F.isnull("valid_to") | (F.col("valid_to") >= cutoff))
        affected = materialize(union_by_name(changes, old_versions), "affected")
        changes = affected.filter(F.isnull("version_no"))
        old_versions = affected.filter(F.isnotnull("version_no"))

        baseline = old_versions.filter(F.col("valid_from") < cutoff).withColumn(
            "changed_at", F.col("valid_from")
        )
        offsets = baseline.select(*keys, (F.col("version_no") - 1).alias("settled"))
        new_versions = join_skewed(
            profile_versions(union_by_name(baseline, changes)), offsets, keys, "left"
        )
        renumbered = new_versions.withColumn(
            "version_no", F.col("version_no") + F.zeroifnull("settled")
        )
        self.history.replace(version, old_versions, renumbered)
