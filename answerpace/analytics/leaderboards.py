"""Rankings of responders: site-wide, per tag and per month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.functions.times import utc_month
from answerpace.operators.ordering import first_per_group, with_rank
from answerpace.operators.pairs import kept_pairs, kept_pairs_by_tag
from answerpace.operators.responders import (
    delay_stats,
    having_min_answers,
    mean_delay_sort_key,
)
from answerpace.operators.users import filter_known_users
from answerpace.plans.report import responder_stats
from answerpace.workspace import materialize

_LEADERBOARD_COLUMNS = ("place", "owneruserid", "mean_time_delta", "answers_count")


def responder_standing(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return each eligible responder's exact rank and the share of the others who are slower."""
    responders = materialize(
        filter_known_users(responder_stats(posts), users), "responders"
    )
    slower_count = F.col("ranked") - (F.col("rank") - 1) - F.col("ties")
    return with_rank(responders, mean_delay_sort_key()).select(
        "owneruserid",
        "answers_count",
        "mean_time_delta",
        F.col("rank").alias("speed_rank"),
        (slower_count / F.greatest(F.col("ranked") - 1, F.lit(1))).alias("faster_than"),
    )


def fastest_by_tag(posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the fastest responders per tag. A pair counts toward every tag on its question."""
    responders = _eligible_responders(kept_pairs_by_tag(posts), ["tag"])
    leaders = first_per_group(responders, ["tag"], ["standing"], top_n)
    return leaders.select("tag", *_LEADERBOARD_COLUMNS)


def monthly_leaderboard(posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's fastest responders with their rank in the previous month.

    The previous rank may be far outside the top N. It is computed by counting the responders
    ranked ahead of each leader, which avoids a full sort of any month.
    """
    month_key = ["answer_month"]
    pairs = kept_pairs(posts).withColumn("answer_month", utc_month("answer_ts"))
    responders = materialize(
        _eligible_responders(pairs, month_key), "monthly-contenders"
    )
    leaders = first_per_group(responders, month_key, ["standing"], top_n)

    # Both broadcasts are bounded at ``top_n`` rows per calendar month, regardless of input size.
    lookup_keys = leaders.select(
        F.add_months("answer_month", -1).alias("answer_month"), "owneruserid"
    )
    prev_standings = responders.join(
        F.broadcast(lookup_keys), [*month_key, "owneruserid"]
    ).select(*month_key, F.col("standing").alias("leader"))
    prev_ranks = (
        responders.join(F.broadcast(prev_standings), month_key)
        .filter(F.col("standing") <= F.col("leader"))
        .groupBy(
            F.add_months("answer_month", 1).alias("answer_month"),
            F.col("leader.owneruserid").alias("owneruserid"),
        )
        .agg(F.count("*").alias("previous_place"))
    )
    return leaders.join(prev_ranks, [*month_key, "owneruserid"], "left").select(
        *month_key, *_LEADERBOARD_COLUMNS, "previous_place"
    )


def _eligible_responders(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return responders with enough pairs per group; ``standing`` sorts by mean delay, then id."""
    stats = having_min_answers(delay_stats(pairs, *keys, "owneruserid"))
    return stats.withColumn(
        "standing", F.struct(mean_delay_sort_key().alias("speed"), "owneruserid")
    )
