"""Cluster responders into segments by response time and answer count."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.learning.models import load_values, save_values
from answerpace.plans.report import responder_stats
from answerpace.workspace import materialize

_FEATURE_COLUMNS = ("mean_time_delta", "answers_count")


@dataclass(frozen=True)
class SegmentModel:
    """K-means model on standardised log mean delay and log answer count, fastest centre first."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, responders: DataFrame, segments: int = 5, seed: int = 0
    ) -> "SegmentModel":
        """Fit the model on the ``mean_time_delta`` and ``answers_count`` columns."""
        log_features = [F.log(column) for column in _FEATURE_COLUMNS]
        row_count, means, stddevs = responders.agg(
            F.count("*"),
            F.array(*map(F.avg, log_features)),
            F.array(*map(F.stddev_pop, log_features)),
        ).first()
        zeros = [0.0] * len(_FEATURE_COLUMNS)
        if not row_count:
            return cls(zeros, zeros, [zeros])
        scaler = cls(means, stddevs, [zeros])
        features = array_to_vector(F.array(*scaler._coordinates())).alias("features")
        kmeans = KMeans(k=segments, seed=seed, maxIter=300, tol=1e-3)
        centres = kmeans.fit(responders.select(features)).clusterCenters()
        return replace(scaler, centres=sorted(centre.tolist() for centre in centres))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by :meth:`save`."""
        return cls(**load_values(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling parameters and cluster centres as a single row."""
        save_values(spark, asdict(self), path)

    def assign(self, responders: DataFrame) -> DataFrame:
        """Add ``segment``, the zero-based index of each responder's nearest cluster centre."""
        features = self._coordinates()
        distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            ]
        )
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return responders.withColumn("segment", nearest_index.cast("int"))

    def _coordinates(self) -> list[Column]:
        return [
            (F.log(column) - mean) / stddev if stddev else F.lit(0.0)
            for column, mean, stddev in zip(
                _FEATURE_COLUMNS, self.means, self.deviations
            )
        ]


def responder_segments(
    posts: DataFrame, model_path: str, segments: int = 5
) -> DataFrame:
    """Fit and save a :class:`SegmentModel`, then segment every responder with enough pairs."""
    responders = materialize(responder_stats(posts).drop("delay_total"), "responders")
    model = SegmentModel.fit(responders, segments)
    model.save(posts.sparkSession, model_path)
    return model.assign(responders)


def assign_segments(posts: DataFrame, model_path: str) -> DataFrame:
    """Assign the responders in ``posts`` to segments using the saved model."""
    model = SegmentModel.load(posts.sparkSession, model_path)
    return model.assign(responder_stats(posts).drop("delay_total"))
