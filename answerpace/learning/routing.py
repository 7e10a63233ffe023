"""Recommend the users most likely to write the accepted answer to a new question."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.text import tag_list
from answerpace.functions.times import SECONDS_PER_DAY, delay_seconds
from answerpace.learning.models import HOLD_OUT_FROM, report_evaluation
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed
from answerpace.operators.ordering import first_per_group
from answerpace.operators.pairs import kept_pairs
from answerpace.operators.threads import dated_posts, is_question
from answerpace.sources.files import stage_compressed
from answerpace.workspace import materialize

# Sentinel tag added to every question to rank responders site-wide. No real tag can equal it.
_ANY_TAG = ""

# Prior strength, as a pseudo-count of answers, for smoothing tag shares towards site-wide shares.
_PRIOR_ANSWERS = 10.0
_HALF_LIFE_DAYS = 365


def fit_routing_table(
    pairs: DataFrame, as_of: datetime.datetime, top_k: int = 3
) -> DataFrame:
    """Return the top responders per tag as ``tag, owneruserid, share``, from ``kept_pairs`` rows.

    ``share`` is the responder's smoothed, recency-weighted share of the tag's accepted answers,
    computed on deduplicated rows. Responders with no answers in a tag rank by their site-wide
    share, so only the site-wide ``top_k`` need to be added as candidates.
    """
    age_days = delay_seconds("answer_ts", F.lit(as_of)) / SECONDS_PER_DAY
    recency_weight = F.greatest(F.pow(0.5, age_days / _HALF_LIFE_DAYS), F.lit(1e-9))
    activity = (
        pairs.drop("weight")
        .distinct()
        .withColumn("tag", F.explode(_routing_tags()))
        .groupBy("tag", "owneruserid")
        .agg(F.sum(recency_weight).alias("answers"))
    )
    activity = materialize(activity, "activity")
    tag_volumes = activity.groupBy("tag").agg(F.sum("answers").alias("volume"))
    site_activity = activity.filter(F.col("tag") == _ANY_TAG)
    site_volume = site_activity.agg(F.sum("answers")).first()[0] or 1.0
    site_shares = site_activity.select(
        "owneruserid", (F.col("answers") / site_volume).alias("site_share")
    )

    top_site_responders = F.explode(_top_responder_ids(site_activity, "answers", top_k))
    candidates = (
        union_by_name(
            activity,
            tag_volumes.select("tag", top_site_responders.alias("owneruserid")),
        )
        .groupBy("tag", "owneruserid")
        .agg(F.zeroifnull(F.max("answers")).alias("answers"))
    )
    candidates = join_skewed(candidates, tag_volumes, ["tag"])
    candidates = join_skewed(candidates, site_shares, ["owneruserid"])
    smoothed_answers = F.col("answers") + _PRIOR_ANSWERS * F.col("site_share")
    scores = candidates.withColumn(
        "share", smoothed_answers / (F.col("volume") + _PRIOR_ANSWERS)
    )
    return _top_responders_per_group(scores, "tag", top_k).select(
        "tag", "owneruserid", "share"
    )


def route_questions(
    questions: DataFrame, routes: DataFrame, top_k: int = 3
) -> DataFrame:
    """Rank responders for questions (``id, tags``), returning ``question_id, place, owneruserid``.

    A responder's score is their maximum share across the question's tags. Anyone in the overall
    ``top_k`` is therefore in the ``top_k`` of some tag, so ``routes`` covers every candidate.
    """
    question_tags = questions.select("id", F.explode(_routing_tags())).toDF(
        "question_id", "tag"
    )
    scores = (
        join_skewed(question_tags, routes, ["tag"])
        .groupBy("question_id", "owneruserid")
        .agg(F.max("share").alias("share"))
    )
    return _top_responders_per_group(scores, "question_id", top_k).select(
        "question_id", "place", "owneruserid"
    )


def recommend_responders(
    posts: DataFrame,
    model_path: str,
    hold_out_from: datetime.datetime = HOLD_OUT_FROM,
    top_k: int = 3,
) -> DataFrame:
    """Fit and save a routing table, route the hold-out questions and report the hit rate.

    A question is a hit if a responder from its ``kept_pairs`` rows is recommended. The baseline
    always recommends the responders with the most training pairs.
    """
    pairs = materialize(kept_pairs(posts, "question_id", "tags"), "pairs")
    train_pairs = pairs.filter(F.col("answer_ts") < hold_out_from)
    routes = stage_compressed(
        fit_routing_table(train_pairs, hold_out_from, top_k), f"{model_path}/routes"
    )
    questions = dated_posts(posts.filter(is_question())).filter(
        F.col("created_ts") >= hold_out_from
    )
    recommendations = materialize(route_questions(questions, routes, top_k), "routed")

    pair_counts = train_pairs.groupBy("owneruserid").agg(F.sum("weight").alias("pairs"))
    recommended_ids = recommendations.groupBy("question_id").agg(
        F.collect_list("owneruserid").alias("named")
    )
    baseline_ids = _top_responder_ids(pair_counts, "pairs", top_k)
    responder_id = F.col("owneruserid")
    metrics = (
        join_skewed(pairs, recommended_ids, ["question_id"])
        .groupBy("question_id")
        .agg(
            F.bool_or(F.array_contains("named", responder_id)).cast("int").alias("hit"),
            F.bool_or(F.array_contains(baseline_ids, responder_id))
            .cast("int")
            .alias("baseline_hit"),
        )
        .agg(
            F.count("*").alias("questions"),
            F.avg("hit").alias("hit_rate"),
            F.avg("baseline_hit").alias("baseline_hit_rate"),
        )
    )
    report_evaluation(metrics, model_path)
    return recommendations


def route_new_questions(posts: DataFrame, model_path: str) -> DataFrame:
    """Run :func:`route_questions` on every question in ``posts`` using the saved routing table."""
    routes = posts.sparkSession.read.parquet(f"{model_path}/routes")
    return route_questions(posts.filter(is_question() & F.isnotnull("id")), routes)


def _routing_tags() -> Column:
    return F.array_append(tag_list(F.coalesce("tags", F.lit(""))), _ANY_TAG)


def _top_responders_per_group(
    scores: DataFrame, group_key: str, top_k: int
) -> DataFrame:
    return first_per_group(scores, [group_key], [F.desc("share"), "owneruserid"], top_k)


def _top_responder_ids(totals: DataFrame, metric_col: str, top_k: int) -> Column:
    """Return the ids of the ``top_k`` responders by ``metric_col`` as an array literal."""
    rows = totals.orderBy(F.desc(metric_col), "owneruserid").take(top_k)
    return F.lit([row.owneruserid for row in rows]).cast("array<bigint>")
