"""Streaming jobs that build accepted pairs and the fastest-responder report from posts.

A stream-stream join keeps all rows for a key in one state partition indefinitely. Instead, each
batch is stored with only the required columns and with duplicates aggregated into counts, then
joined to the previous batches as a static table. Adaptive query execution can split the skewed
partitions of that join, so a hot answer id does not become a bottleneck.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.maintenance.live_report import LiveReport
from answerpace.operators.joins import join_skewed
from answerpace.operators.lookups import in_ranges, compute_covering_ranges
from answerpace.operators.pairs import filter_min_delay, pairing_key, with_delays
from answerpace.operators.threads import creation_time, is_question
from answerpace.sources.batch_log import BatchLog
from answerpace.streaming.copies import explode_copies
from answerpace.streaming.job import BatchJob

# ``party`` holds the post id for a question and the author's user id for an answer.
_SEEN_POSTS_SCHEMA = (
    "answer_id bigint, asks boolean, party bigint, created_ts timestamp, copies bigint"
)
_PAIRS_SCHEMA = (
    "question_id bigint, answer_id bigint, owneruserid bigint, answer_ts timestamp, "
    "delay_seconds bigint"
)


class PairMatcher:
    """Stores the posts that could form a qualifying pair and joins each batch against them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.seen = BatchLog(
            spark,
            path,
            _SEEN_POSTS_SCHEMA,
            sorted_by=("answer_id", "party", "created_ts"),
        )

    def completed_by(self, posts: DataFrame, version: int) -> DataFrame:
        """Store batch ``version`` and return the weighted qualifying pairs that it completes.

        A pair is completed by whichever of its question and answer arrives last.
        """
        self.seen.append(version, _select_pair_candidates(posts))
        new_posts = self.seen.batch(version)
        key_ranges = (
            compute_covering_ranges(new_posts.select("answer_id")) if version else []
        )
        prior_posts = self.seen.read(version - 1).filter(
            in_ranges("answer_id", key_ranges)
        )
        return _kept_pairs(new_posts, prior_posts.union(new_posts)).union(
            _kept_pairs(prior_posts, new_posts)
        )


class PairFeed(BatchJob):
    """Appends one row per completed pair to a table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.matcher = PairMatcher(spark, f"{path}/seen")
        self.pairs = BatchLog(spark, f"{path}/pairs", _PAIRS_SCHEMA)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.pairs.append(
            version, explode_copies(self.matcher.completed_by(batch, version), "weight")
        )

    def read(self) -> DataFrame:
        return self.pairs.read()


class LiveResponders(BatchJob):
    """Aggregates completed pairs into a ``LiveReport``, writing only the affected responders."""

    def __init__(self, spark: SparkSession, path: str, users: DataFrame) -> None:
        super().__init__(spark, path)
        self.matcher = PairMatcher(spark, f"{path}/seen")
        self.live = LiveReport(spark, path)
        self.users = users

    def apply(self, batch: DataFrame, version: int) -> None:
        self.live.add_pairs(
            version, self.matcher.completed_by(batch, version), self.users
        )

    def read(self) -> DataFrame:
        return self.live.read()


def _select_pair_candidates(posts: DataFrame) -> DataFrame:
    projected = posts.select(
        pairing_key().alias("answer_id"),
        is_question().alias("asks"),
        F.when(is_question(), F.col("id"))
        .otherwise(F.col("owneruserid"))
        .alias("party"),
        creation_time().alias("created_ts"),
    )
    return (
        projected.dropna(subset=["answer_id", "created_ts"])
        .filter(F.col("asks") | F.isnotnull("party"))
        .groupBy(projected.columns)
        .agg(F.count("*").alias("copies"))
    )


def _kept_pairs(
    question_candidates: DataFrame, answer_candidates: DataFrame
) -> DataFrame:
    questions = question_candidates.filter("asks").drop("asks")
    answers = answer_candidates.filter(~F.col("asks")).drop("asks")
    pairs = join_skewed(
        questions.toDF("answer_id", "question_id", "question_ts", "questions"),
        answers.toDF("answer_id", "owneruserid", "answer_ts", "answers"),
        ["answer_id"],
    )
    weight = (F.col("questions") * F.col("answers")).alias("weight")
    return filter_min_delay(with_delays(pairs)).select(
        "question_id", "answer_id", "owneruserid", "answer_ts", "delay_seconds", weight
    )
