"""Estimate responder speed, adjusted for topic effects and small sample sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.text import first_tag
from answerpace.operators.joins import join_skewed
from answerpace.operators.linear_systems import conjugate_gradient
from answerpace.operators.pairs import kept_pairs
from answerpace.workspace import materialize


def tag_adjusted_speed(posts: DataFrame, shrinkage: float = 5.0) -> DataFrame:
    """Estimate each responder's ``speed_factor``, a multiplier on their topics' typical delay.

    The centred log delay is modelled as a responder effect plus an effect of the question's first
    tag, fitted by ridge regression. The penalty acts like ``shrinkage`` extra answers at average
    speed, which prevents extreme estimates for responders with few answers.

    Given the topic effects, a responder's effect is the regularized mean of their residuals. The
    solver therefore fits only the topic effects, and responder effects take one more pass.
    """
    stats = _responder_topic_stats(posts)
    pair_count = F.col("pairs")
    residual_sum = F.col("excess")
    topic_effect = F.col("value")

    def join_topic_effects(effects: DataFrame) -> DataFrame:
        return join_skewed(stats, effects.toDF("topic", "value"), ["topic"])

    def estimate_responder_effects(df: DataFrame, total: Column) -> DataFrame:
        effect = F.sum(total) / (F.sum(pair_count) + shrinkage)
        return df.groupBy("owneruserid").agg(
            F.sum(pair_count).alias("answers_count"), effect.alias("effect")
        )

    def aggregate_by_topic(responders: DataFrame, *agg_exprs: Column) -> DataFrame:
        joined = join_skewed(stats, responders, ["owneruserid"])
        return joined.groupBy(F.col("topic").alias("node")).agg(*agg_exprs)

    def propagate_topic_effects(effects: DataFrame) -> DataFrame:
        responders = estimate_responder_effects(
            join_topic_effects(effects), pair_count * topic_effect
        )
        return aggregate_by_topic(responders, F.sum(pair_count * F.col("effect")))

    equations = aggregate_by_topic(
        estimate_responder_effects(stats, residual_sum),
        (F.sum(pair_count) + shrinkage).alias("diagonal"),
        F.sum(residual_sum - pair_count * F.col("effect")).alias("constant"),
    )
    topics = conjugate_gradient(
        materialize(equations, "topic-equations"), propagate_topic_effects
    )
    return estimate_responder_effects(
        join_topic_effects(topics), residual_sum - pair_count * topic_effect
    ).select("owneruserid", "answers_count", F.exp("effect").alias("speed_factor"))


def _responder_topic_stats(posts: DataFrame) -> DataFrame:
    """Count ``pairs`` and sum the centred log delays as ``excess`` per responder and topic."""
    stats = (
        kept_pairs(posts, "tags")
        .groupBy("owneruserid", first_tag("tags").alias("topic"))
        .agg(
            F.sum("weight").alias("pairs"),
            F.sum(F.col("weight") * F.log("delay_seconds")).alias("log_total"),
        )
    )
    stats = materialize(stats, "responder-topics")
    global_mean = stats.agg(F.sum("log_total") / F.sum("pairs")).first()[0] or 0.0
    return stats.withColumn("excess", F.col("log_total") - F.col("pairs") * global_mean)
