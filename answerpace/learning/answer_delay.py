"""Predict the delay to a question's accepted answer from features known at posting time."""

import datetime
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.columns import evaluate_once
from answerpace.functions.text import first_tag, tag_list
from answerpace.functions.times import iso_weekday, utc_hour
from answerpace.learning.models import (
    HOLD_OUT_FROM,
    LinearScore,
    group_residuals,
    report_evaluation,
    text_features,
    with_group_effect,
)
from answerpace.operators.pairs import kept_pairs
from answerpace.operators.threads import dated_posts, is_question
from answerpace.sources.files import stage_compressed
from answerpace.workspace import materialize

_GROUP_KEYS = ("topic", "asker_id")


@dataclass(frozen=True)
class DelayModel:
    """A linear regression of log delay on a question's text, time, topic and asker."""

    score: LinearScore
    residuals: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame, path: str) -> "DelayModel":
        """Fit on :func:`question_features` rows with a ``log_delay`` label and save to ``path``."""
        mean = train_df.agg(F.avg("log_delay")).first()[0] or 0.0
        encoded_df = train_df = train_df.withColumn(
            "residual", F.col("log_delay") - mean
        )
        residuals = {}
        for key in _GROUP_KEYS:
            residuals[key] = stage_compressed(
                group_residuals(train_df, key), f"{path}/{key}"
            )
            encoded_df = with_group_effect(
                encoded_df, residuals[key], key, leave_own_out=True
            )
        features = [*_numeric_features(), *(f"{key}_effect" for key in _GROUP_KEYS)]
        regression = LinearRegression(
            labelCol="log_delay", regParam=0.01, solver="normal"
        )
        score = LinearScore.fit(
            regression, materialize(encoded_df, "training"), features
        )
        score.save(train_df.sparkSession, f"{path}/score")
        return cls(score, residuals)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayModel":
        """Load a model saved by :meth:`fit`."""
        residuals = {key: spark.read.parquet(f"{path}/{key}") for key in _GROUP_KEYS}
        return cls(LinearScore.load(spark, f"{path}/score"), residuals)

    def predict(self, questions: DataFrame) -> DataFrame:
        """Add ``predicted_log_delay``, in log seconds, to :func:`question_features` rows."""
        for key, residuals in self.residuals.items():
            questions = with_group_effect(questions, residuals, key)
        return questions.withColumn("predicted_log_delay", self.score.column())


def question_features(posts: DataFrame) -> DataFrame:
    """Extract the features known at posting time from the earliest row per ``question_id``."""
    feature_struct = F.struct(
        "created_ts",
        first_tag("tags").alias("topic"),
        F.col("owneruserid").alias("asker_id"),
        *[feature.alias(name) for name, feature in _numeric_features().items()],
    )
    return (
        dated_posts(posts.filter(is_question()))
        .select(
            F.col("id").alias("question_id"),
            evaluate_once(feature_struct).alias("known"),
        )
        .groupBy("question_id")
        .agg(F.min("known").alias("known"))
        .select("question_id", "known.*")
    )


def predict_answer_delay(
    posts: DataFrame, model_path: str, hold_out_from: datetime.datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Fit and save a :class:`DelayModel`, report held-out RMSE, and score all labelled questions.

    The label is the log of the minimum delay over a question's kept pairs. The baseline predicts
    the training mean.
    """
    labels = (
        kept_pairs(posts, "question_id")
        .groupBy("question_id")
        .agg(
            (F.min("question_ts") >= hold_out_from).alias("held_out"),
            F.log(F.min("delay_seconds")).alias("log_delay"),
        )
    )
    examples = materialize(
        labels.join(question_features(posts), "question_id"), "examples"
    )
    train_df = examples.filter(~F.col("held_out"))
    predictions = DelayModel.fit(train_df, model_path).predict(examples)

    estimates = {
        "rmse": F.col("predicted_log_delay"),
        "baseline_rmse": train_df.agg(F.avg("log_delay")).scalar(),
    }
    errors = predictions.filter("held_out").select(
        *[
            (estimate - F.col("log_delay")).alias(name)
            for name, estimate in estimates.items()
        ]
    )
    rmse_exprs = [F.sqrt(F.avg(F.col(name) ** 2)).alias(name) for name in estimates]
    report_evaluation(
        errors.agg(F.count("*").alias("questions"), *rmse_exprs), model_path
    )
    return predictions.select(
        "question_id", "held_out", "log_delay", "predicted_log_delay"
    )


def score_questions(posts: DataFrame, model_path: str) -> DataFrame:
    """Return ``predicted_log_delay`` for every question in ``posts`` using a saved model."""
    model = DelayModel.load(posts.sparkSession, model_path)
    return model.predict(question_features(posts)).select(
        "question_id", "predicted_log_delay"
    )


def _numeric_features() -> dict[str, Column]:
    hour_angle = utc_hour("created_ts") * (2 * math.pi / 24)
    return {
        **text_features(),
        "log_title_length": F.log1p(F.length(F.coalesce("title", F.lit("")))),
        "log_tag_count": F.log1p(F.size(tag_list(F.coalesce("tags", F.lit(""))))),
        "is_weekend": (iso_weekday("created_ts") >= 6).cast("double"),
        "hour_sine": F.sin(hour_angle),
        "hour_cosine": F.cos(hour_angle),
    }
