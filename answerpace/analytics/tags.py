"""Response metrics for individual tags and co-occurring tag pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.analytics.delay_patterns import median_minutes
from answerpace.functions.text import tag_list
from answerpace.operators.joins import join_skewed
from answerpace.operators.pairs import kept_pairs, kept_pairs_by_tag
from answerpace.operators.quantiles import value_positions
from answerpace.operators.responders import delay_stats
from answerpace.operators.threads import is_question
from answerpace.workspace import materialize


def tag_response_summary(posts: DataFrame) -> DataFrame:
    """Return question, pair and responder counts, median delay and top responder share per tag."""
    question_counts = (
        posts.filter(is_question())
        .select(F.explode(tag_list("tags")).alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("question_rows"))
    )
    pairs = kept_pairs_by_tag(posts).select(
        "tag", "owneruserid", "delay_seconds", "weight"
    )
    pairs = materialize(pairs, "pairs")
    answer_stats = (
        pairs.groupBy("tag", "owneruserid")
        .agg(F.sum("weight").alias("pairs"))
        .groupBy("tag")
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.count("*").alias("responders"),
            (F.max("pairs") / F.sum("pairs")).alias("top_responder_share"),
        )
    )
    medians = (
        value_positions(pairs, ["tag"], "delay_seconds")
        .groupBy("tag")
        .agg(median_minutes())
    )
    return (
        question_counts.join(join_skewed(answer_stats, medians, ["tag"]), "tag", "left")
        .fillna({"pair_count": 0, "responders": 0})
        .select(
            "tag",
            "question_rows",
            "pair_count",
            "responders",
            "median_minutes",
            "top_responder_share",
        )
    )


def tag_pair_delays(posts: DataFrame, min_pairs: int = 2) -> DataFrame:
    """Return the mean delay per co-occurring tag pair and its ratio to the slower tag's mean.

    Tag pairs are generated from each question's short tag array. Joins on tag happen only after
    both sides are aggregated.
    """
    tagged = (
        kept_pairs(posts, "tags")
        .withColumn("tags", F.sort_array(tag_list("tags")))
        .select("*", F.posexplode("tags").alias("position", "tag_a"))
    )
    remaining_tags = F.slice("tags", F.col("position") + 2, F.size("tags"))
    tag_pair_stats = delay_stats(
        tagged.withColumn("tag_b", F.explode(remaining_tags)),
        "tag_a",
        "tag_b",
        count="pair_count",
    ).filter(F.col("pair_count") >= min_pairs)
    tag_means = delay_stats(tagged, "tag_a").select("tag_a", "mean_time_delta")
    for tag_col, mean_col in (("tag_a", "mean_a"), ("tag_b", "mean_b")):
        tag_pair_stats = join_skewed(
            tag_pair_stats, tag_means.toDF(tag_col, mean_col), [tag_col]
        )
    slowdown = F.col("mean_time_delta") / F.greatest("mean_a", "mean_b")
    return tag_pair_stats.select(
        "tag_a", "tag_b", "pair_count", "mean_time_delta", slowdown.alias("slowdown")
    )
