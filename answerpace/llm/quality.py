"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between high- and low-quality texts. A linear
model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008), and its margins are
calibrated to probabilities with Platt scaling (Platt, 1999). Training uses a bounded sample of the
labelled rows. Scoring is a single pass over the texts with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.columns import ColumnOrName
from answerpace.llm.batches import map_texts
from answerpace.llm.ngrams import FEATURES, ngram_indicators
from answerpace.llm.tables import bounded_sample
from answerpace.operators.ordering import first_per_group
from answerpace.workspace import materialize, scratch_scope

THRESHOLD = 0.7

_FOLDS = 4
_MAX_EPOCHS = 200
_TOLERANCE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size is fixed by the number of hashed features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Evaluate the decision function on each text's scaled, L2-normalised features."""
        values = self.ratios.take(features)
        products = np.add.reduceat(
            values * self.weights.take(features), offsets[:-1], dtype=float
        )
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1], dtype=float))
        return products / np.where(norms > 0, norms, 1) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return _sigmoid(
            self.slope * self.margins(*ngram_indicators(texts)) + self.intercept
        )


def quality_score(text: ColumnOrName, model: QualityModel) -> Column:
    """Predict the probability of high quality from the full text. Null is scored as empty."""
    model_bc = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        text, lambda texts: pa.array(model_bc.value.scores(texts)), "double"
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that :func:`classify_quality` accepts, without adding columns."""
    return docs.filter(quality_score("text", model) >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = 10_000,
    max_indicators: int = 16_000_000,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Documents are sampled by a hash of the id. The sample is capped at ``max_rows`` full texts and
    ``max_indicators`` n-gram indicators (four bytes each). Ids are deduplicated, and those that are
    null or have conflicting labels are dropped. With no training examples, every text scores 0.5.
    """
    with scratch_scope():
        examples, y = _sample_training_examples(docs, labels, max_rows, max_indicators)

    # Calibrate probabilities on out-of-fold margins.
    margins = np.zeros(len(y))
    folds = np.arange(len(y)) % _FOLDS
    for fold in np.unique(folds):
        train_indices = np.flatnonzero(folds != fold)
        model = _fit([examples[i] for i in train_indices], y[train_indices], cost)
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margins(examples[i], np.array([0, len(examples[i])]))[0]
    slope, intercept = _calibrate(margins, y)
    return replace(_fit(examples, y, cost), slope=slope, intercept=intercept)


def log_count_ratios(examples: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio of positive to negative examples.

    Features absent from the training data get 0, so unseen n-grams do not affect the score.
    """
    counts = np.zeros((2, FEATURES), np.float32)
    for features, label in zip(examples, y):
        counts[int(label > 0), features] += 1
    is_observed = counts.any(axis=0)
    negative, positive = counts[:, is_observed] + 1
    ratios = np.zeros(FEATURES, np.float32)
    ratios[is_observed] = np.log(positive / positive.sum()) - np.log(
        negative / negative.sum()
    )
    return ratios


def dual_coordinate_descent(
    examples: list[np.ndarray], y: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias, minimising half their squared norm plus ``cost`` times hinge loss.

    Each step solves for one example's dual variable. A shrinking heuristic skips examples that are
    optimal at a bound until the active set has converged, and then rechecks them.
    """
    weights = np.zeros(FEATURES, np.float32)
    bias = 0.0
    alphas = np.zeros(len(y))
    rng = np.random.default_rng(0)
    active = all_indices = np.arange(len(y))
    for _ in range(_MAX_EPOCHS):
        next_active, max_violation = [], 0.0
        for i in rng.permutation(active):
            features = examples[i]
            label = y[i]
            alpha = alphas[i]
            values = ratios.take(features)
            values /= np.sqrt(values @ values) or 1
            gradient = label * (weights.take(features) @ values + bias) - 1
            if (alpha == 0 and gradient > 0) or (alpha == cost and gradient < 0):
                continue
            next_active.append(i)
            max_violation = max(max_violation, abs(gradient))
            alphas[i] = min(max(alpha - gradient / (values @ values + 1), 0), cost)
            step = label * (alphas[i] - alpha)
            weights[features] += step * values
            bias += step
        if max_violation <= _TOLERANCE and len(active) == len(all_indices):
            break
        active = next_active if max_violation > _TOLERANCE else all_indices
    return weights, float(bias)


def _fit(examples: list[np.ndarray], y: np.ndarray, cost: float) -> QualityModel:
    ratios = log_count_ratios(examples, y)
    return QualityModel(ratios, *dual_coordinate_descent(examples, y, ratios, cost))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_indicators: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample labelled texts and collect their features and labels (-1 or 1) to the driver."""
    valid_labels = (
        labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality") * 2 - 1).alias("sign"))
        .filter(F.abs("sign") == 1)
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, "doc_id", max_rows))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features = map_texts("text", _feature_lists, "array<int>")
    sample = first_per_group(texts, ["doc_id"], ["text"], 1).withColumn(
        "features", features
    )
    sample = materialize(sample.select("draw", "sign", "features"), "examples")

    sizes = (
        sample.select("draw", F.size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    keys_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_indicators
    ]
    table = sample.filter(
        F.col("draw") <= int(keys_in_budget.max(initial=-1))
    ).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    examples = [table["features"][i].values.to_numpy() for i in order]
    return examples, table["sign"].to_numpy()[order]


def _feature_lists(texts: pa.Array) -> pa.Array:
    features, offsets = ngram_indicators(texts)
    return pa.ListArray.from_arrays(offsets, features)


def _calibrate(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map margins to smoothed labels."""
    num_pos = np.count_nonzero(y > 0)
    targets = np.where(y > 0, (num_pos + 1) / (num_pos + 2), 1 / (len(y) - num_pos + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs, ridge = np.zeros(2), 0.01
    for _ in range(50):
        probs = _sigmoid(design @ coefs)
        hessian = (design.T * probs * (1 - probs)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets) + ridge * coefs)
        coefs -= step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
