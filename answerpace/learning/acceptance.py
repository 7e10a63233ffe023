"""Predict which of a question's answers will be accepted."""

import datetime
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.columns import evaluate_once
from answerpace.functions.times import delay_seconds
from answerpace.learning.models import (
    HOLD_OUT_FROM,
    LinearScore,
    group_residuals,
    report_evaluation,
    text_features,
    with_group_effect,
)
from answerpace.operators.joins import join_skewed
from answerpace.operators.threads import dated_posts, is_answer, is_question
from answerpace.sources.files import stage_compressed
from answerpace.workspace import materialize

# Scores are clipped to this magnitude so that probabilities do not overflow or underflow.
_SCORE_LIMIT = 300.0


@dataclass(frozen=True)
class AcceptanceModel:
    """A conditional logit model: probabilities are the softmax of a thread's answer scores."""

    score: LinearScore
    authors: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, path: str) -> "AcceptanceModel":
        """Fit on the output of :func:`filter_decided_contested_threads` and save to ``path``.

        The accepted answer is paired with every other answer in its thread, which reduces the fit
        to logistic regression on feature differences. Threads are weighted equally, regardless of
        answer count.
        """
        residual = F.col("is_accepted").cast("double") - 1 / F.col("answers")
        train_df = train_df.withColumn("residual", residual)
        authors = stage_compressed(
            group_residuals(train_df, "author_id"), f"{path}/authors"
        )
        encoded_df = with_group_effect(
            train_df, authors, "author_id", leave_own_out=True
        )

        features = [*text_features(), *_thread_features(), "author_id_effect"]
        accepted_features = F.struct(*features).alias("winner")
        accepted_answers = encoded_df.filter("is_accepted").select(
            "question_id", accepted_features
        )
        sign = 2 * F.col("label") - 1
        pairwise_df = (
            join_skewed(
                encoded_df.filter(~F.col("is_accepted")),
                accepted_answers,
                ["question_id"],
            )
            .withColumn("label", F.explode(F.lit([0.0, 1.0])))
            .select(
                "label",
                (1 / (F.col("answers") - 1)).alias("weight"),
                *[
                    (sign * (F.col("winner")[name] - F.col(name))).alias(name)
                    for name in features
                ],
            )
        )
        regression = LogisticRegression(
            weightCol="weight", fitIntercept=False, regParam=0.002
        )
        score = LinearScore.fit(regression, materialize(pairwise_df, "duels"), features)
        score.save(train_df.sparkSession, f"{path}/score")
        return cls(score, authors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AcceptanceModel":
        """Load a model saved by :meth:`fit`."""
        return cls(
            LinearScore.load(spark, f"{path}/score"),
            spark.read.parquet(f"{path}/authors"),
        )

    def predict(self, answers: DataFrame) -> DataFrame:
        """Add a ``probability``, summing to 1 per question, to :func:`answer_features` rows."""
        score = F.least(
            F.greatest(self.score.column(), F.lit(-_SCORE_LIMIT)), F.lit(_SCORE_LIMIT)
        )
        answers = with_group_effect(answers, self.authors, "author_id")
        scored = answers.withColumn("odds", F.exp(score))
        thread_totals = scored.groupBy("question_id").agg(
            F.sum("odds").alias("thread_odds")
        )
        return (
            join_skewed(scored, thread_totals, ["question_id"])
            .withColumn("probability", F.col("odds") / F.col("thread_odds"))
            .drop("odds", "thread_odds")
        )


def answer_features(posts: DataFrame) -> DataFrame:
    """Return the features and ``is_accepted`` label per ``question_id`` and ``answer_id``.

    Posts are deduplicated by keeping the earliest row. If a question has several accepted answer
    ids, the largest is used.
    """
    dated = dated_posts(posts)
    questions = (
        dated.filter(is_question())
        .groupBy(F.col("id").alias("question_id"))
        .agg(
            F.min(F.struct("created_ts", "owneruserid")).alias("asked"),
            F.max("acceptedanswerid").alias("accepted_id"),
        )
    )
    feature_struct = F.struct(
        "created_ts",
        F.col("owneruserid").alias("author_id"),
        *[feature.alias(name) for name, feature in text_features().items()],
    )
    answers = (
        dated.filter(is_answer() & F.col("parentid").isNotNull())
        .withColumn("written", evaluate_once(feature_struct))
        .groupBy(F.col("parentid").alias("question_id"), F.col("id").alias("answer_id"))
        .agg(F.min("written").alias("written"))
        .select("question_id", "answer_id", "written.*")
    )
    return (
        join_skewed(answers, questions, ["question_id"])
        .withColumns(_thread_features())
        .withColumn("asked_ts", F.col("asked.created_ts"))
        .withColumn("is_accepted", F.col("answer_id").eqNullSafe(F.col("accepted_id")))
        .drop("asked", "accepted_id")
    )


def filter_decided_contested_threads(answers: DataFrame) -> DataFrame:
    """Filter :func:`answer_features` rows to threads with multiple answers, one accepted."""
    threads = (
        answers.groupBy("question_id")
        .agg(
            F.count("*").alias("answers"), F.bool_or("is_accepted").alias("is_decided")
        )
        .filter(F.col("is_decided") & (F.col("answers") > 1))
    )
    return join_skewed(answers, threads.drop("is_decided"), ["question_id"])


def predict_accepted_answer(
    posts: DataFrame, model_path: str, hold_out_from: datetime.datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Fit and save an :class:`AcceptanceModel`, report held-out log loss, and return predictions.

    Predictions cover all threads with multiple answers, one of them accepted. The loss is the mean
    of ``-ln(probability)`` over accepted answers. The baseline is uniform over a thread's answers.
    """
    examples = filter_decided_contested_threads(
        materialize(answer_features(posts), "answers")
    )
    is_held_out = F.col("asked_ts") >= hold_out_from
    examples = materialize(examples.withColumn("held_out", is_held_out), "contests")
    model = AcceptanceModel.fit(examples.filter(~F.col("held_out")), model_path)
    columns = ["question_id", "answer_id", "held_out", "is_accepted", "probability"]
    predictions = materialize(
        model.predict(examples).select(*columns, "answers"), "predictions"
    )
    metrics = predictions.filter(F.col("held_out") & F.col("is_accepted")).agg(
        F.count("*").alias("questions"),
        F.avg(-F.log("probability")).alias("loss"),
        F.avg(F.log("answers")).alias("baseline_loss"),
    )
    report_evaluation(metrics, model_path)
    return predictions.select(columns)


def score_answers(posts: DataFrame, model_path: str) -> DataFrame:
    """Predict ``probability`` for every answer to a question in ``posts`` with a saved model."""
    model = AcceptanceModel.load(posts.sparkSession, model_path)
    answers = materialize(answer_features(posts), "answers")
    return model.predict(answers).select("question_id", "answer_id", "probability")


def _thread_features() -> dict[str, Column]:
    delay = delay_seconds("asked.created_ts", "created_ts")
    is_self_answer = F.coalesce(
        F.col("author_id") == F.col("asked.owneruserid"), F.lit(False)
    )
    return {
        "log_delay": F.log1p(F.abs(delay)),
        "predates_question": (delay < 0).cast("double"),
        "is_by_asker": is_self_answer.cast("double"),
        "is_ownerless": F.isnull("author_id").cast("double"),
    }
