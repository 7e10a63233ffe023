"""Shared model utilities: the time-based train/test split, linear scores and target encoding."""

import datetime
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.operators.joins import join_skewed
from answerpace.sources.files import sink_overwrite, stage_compressed

log = logging.getLogger(__name__)

# Models are trained on data before this cutoff and evaluated on the rest.
HOLD_OUT_FROM = datetime.datetime(2023, 7, 1, tzinfo=datetime.UTC)

# Smoothing pseudo-count: each group is treated as having this many extra rows with zero residual.
_PRIOR_ROWS = 5.0


def save_values(spark: SparkSession, values: Mapping[str, object], path: str) -> None:
    """Save named constants as a single-row table."""
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    sink_overwrite(spark.range(1, numPartitions=1).select(*columns), path)


def load_values(spark: SparkSession, path: str) -> dict:
    """Load the values saved by :func:`save_values` or :func:`report_evaluation`."""
    return spark.read.parquet(path).first().asDict()


def report_evaluation(metrics_df: DataFrame, model_path: str) -> None:
    """Log a single row of held-out metrics and save it to ``<model_path>/evaluation``."""
    metrics = stage_compressed(metrics_df, f"{model_path}/evaluation").first().asDict()
    log.info("Held-out results of the model in %s: %s", model_path, metrics)


def text_features() -> dict[str, Column]:
    """Return features of a post's full ``body`` as doubles. A null body is treated as empty."""
    body = F.coalesce("body", F.lit(""))
    return {
        "log_body_length": F.log1p(F.length(body)),
        "has_code_block": body.contains("<pre>").cast("double"),
        "has_code": body.contains("<code>").cast("double"),
        "has_link": body.contains("<a ").cast("double"),
    }


@dataclass(frozen=True)
class LinearScore:
    """Coefficients fitted by Spark ML and applied as a plain column expression."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Sequence[str]
    ) -> "LinearScore":
        """Fit a linear ``estimator`` to the feature columns. Empty input gives a zero score."""
        if df.isEmpty():
            return cls(0.0, dict.fromkeys(features, 0.0))
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(df))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearScore":
        """Load the intercept and coefficients saved by :meth:`save`."""
        values = load_values(spark, path)
        return cls(values.pop("intercept"), values)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the intercept and coefficients as a single row."""
        save_values(spark, {"intercept": self.intercept, **self.coefficients}, path)

    def column(self) -> Column:
        """Return an expression that computes the score from the feature columns."""
        terms = (weight * F.col(name) for name, weight in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))


def group_residuals(train_df: DataFrame, key: str) -> DataFrame:
    """Return the sum and count of ``residual`` per non-null ``key``.

    Tags and users have too high a cardinality for one coefficient each. Their statistics stay in
    this distributed table, and :func:`with_group_effect` target-encodes them as a single feature.
    """
    return (
        train_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("residual").alias("group_total"), F.count("*").alias("group_rows"))
    )


def with_group_effect(
    df: DataFrame, residuals: DataFrame, key: str, leave_own_out: bool = False
) -> DataFrame:
    """Add ``<key>_effect``, the smoothed mean residual of the row's group, or 0 if it is unseen.

    Set ``leave_own_out`` on training data to use leave-one-out encoding and avoid target leakage.
    """
    total = F.col("group_total")
    count = F.col("group_rows")
    if leave_own_out:
        total = total - F.col("residual")
        count = count - 1
    effect = F.coalesce(total / (count + _PRIOR_ROWS), F.lit(0.0))
    joined = join_skewed(df, residuals, [key], "left")
    return joined.withColumn(f"{key}_effect", effect).drop("group_total", "group_rows")
