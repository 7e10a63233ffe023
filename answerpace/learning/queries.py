"""Queries that fit models to the tables in a data directory and save them to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.learning import (
    acceptance,
    answer_delay,
    bootstrap,
    fair_speed,
    routing,
    segments,
)
from answerpace.sources.files import read_table, read_tables
from answerpace.workspace import scratch_path


def tag_adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate responder speed factors by ridge regression with topic effects; below 1 is fast.

    The raw mean is biased towards responders in fast topics and is noisy for small samples.
    """
    return fair_speed.tag_adjusted_speed(read_table(spark, data_dir, "posts"))


def rank_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95 percent bootstrap confidence interval for each eligible responder's rank.

    The intervals help distinguish real rank differences from sampling noise.
    """
    return bootstrap.rank_confidence(*read_tables(spark, data_dir, "posts", "users"))


def predict_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted log delay per question, training on earlier questions.

    The prediction can give an asker an expected wait time.
    """
    posts = read_table(spark, data_dir, "posts")
    return answer_delay.predict_answer_delay(posts, scratch_path(spark, "delay-model"))


def predict_accepted_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict acceptance probabilities in threads with multiple answers, one of them accepted.

    The model can rank a thread's answers until the asker accepts one.
    """
    posts = read_table(spark, data_dir, "posts")
    return acceptance.predict_accepted_answer(
        posts, scratch_path(spark, "acceptance-model")
    )


def recommend_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three responders for each recent question, based on earlier pairs in its tags.

    Notifying them routes the question to the users most likely to solve it.
    """
    posts = read_table(spark, data_dir, "posts")
    return routing.recommend_responders(posts, scratch_path(spark, "routing-model"))


def responder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster responders into five k-means segments by mean delay and answer count.

    Segments let the site target groups such as fast, frequent responders.
    """
    posts = read_table(spark, data_dir, "posts")
    return segments.responder_segments(posts, scratch_path(spark, "segment-model"))
