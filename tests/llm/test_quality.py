"""Test the quality classifier for held-out accuracy, solver convergence and label leakage."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from answerpace.llm import quality, queries
from answerpace.llm.ngrams import ngram_indicators
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_prose,
    read_stored_rows,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def features_of(texts):
    features, offsets = ngram_indicators(pa.array(texts, pa.string()))
    return np.split(features, offsets[1:-1])


def labelled_texts(count, seed):
    """Yield labelled prose (1) and low-quality variants (0): menus, all caps or a repeated word."""
    rng = random.Random(seed)
    for i in range(count):
        words = generate_prose(rng, rng.randint(30, 200)).split()
        negatives = [
            " | ".join(words),
            "!! ".join(words).upper(),
            f"{words[1].strip(',.')} " * 50,
        ]
        yield (" ".join(words), 1) if i % 3 else (rng.choice(negatives), 0)


def fit_model(spark, examples, **limits):
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )
    return quality.fit_quality_model(docs, labels, **limits)


def test_held_out_recall_meets_threshold_for_each_class(spark, large_site):
    labels = dict(read_stored_rows(large_site, "labels", "doc_id", "quality"))
    result = rows(queries.quality_scores(spark, large_site))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _, _ in result)
    for label in (0, 1):
        predictions = [
            row[3] for row in result if row[1] and labels.get(row[0]) == label
        ]
        assert len(predictions) > 100 and predictions.count(label) >= 0.97 * len(
            predictions
        )


def test_scores_every_row_without_shuffle(spark, corpus):
    result = queries.quality_scores(spark, corpus)
    scored = rows(result)
    assert_same_rows(
        [row[:1] for row in scored], read_stored_rows(corpus, "documents", "doc_id")
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in scored
    )
    assert "Exchange" not in get_physical_plan(result)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    examples = list(enumerate(labelled_texts(60, seed=1)))

    def compute_scores(flip_held_out):
        labels = [
            (n, label ^ (flip_held_out and is_held_out(n)))
            for n, (_, label) in examples
        ]
        texts = [(n, text, f"site {flip_held_out}") for n, (text, _) in examples]
        data_dir = write_corpus(tmp_path_factory.mktemp("labelled"), texts, labels)
        return sorted(rows(queries.quality_scores(spark, data_dir)))

    assert compute_scores(False) == compute_scores(True)


def test_drops_unseen_low_quality_rows_and_preserves_others(spark):
    model = fit_model(spark, list(labelled_texts(150, seed=2)))
    unseen = list(labelled_texts(90, seed=3))
    docs = documents(spark, [(label, text) for text, label in unseen * 2])
    assert_same_rows(
        rows(quality.drop_low_quality(docs, model)), rows(docs.filter("doc_id = 1"))
    )


@pytest.mark.parametrize("bound", [{"max_rows": 5}, {"max_indicators": 1_500}])
def test_training_sample_respects_size_limits(spark, bound):
    examples = list(labelled_texts(200, seed=4))
    max_features = max(map(len, features_of([text for text, _ in examples])))
    assert (
        0
        < np.count_nonzero(fit_model(spark, examples, **bound).ratios)
        <= 5 * max_features
    )


def test_scores_default_to_one_half_without_labels(spark):
    scored = quality.classify_quality(
        documents(spark, edge_case_rows()), fit_model(spark, [])
    )
    assert rows(scored, "score", "predicted") == [(0.5, 0)] * len(edge_case_rows())


def test_features_cover_full_text_and_are_independent_of_batch():
    texts = [text for _, text in edge_case_rows()] + ["one one", "one", "", "!"] * 1_100
    for text, features in zip(texts[:20], features_of(texts)):
        assert features.tolist() == features_of([text])[0].tolist()
    longest_text = max(filter(None, texts), key=len)
    base_features, extended_features = features_of(
        [longest_text, longest_text + " zzz"]
    )
    assert set(extended_features) > set(base_features)


def test_log_count_ratios_use_smoothed_frequencies():
    ratios = quality.log_count_ratios([[0, 1], [0], [1, 2]], np.array([1, 1, -1]))
    assert ratios[:4] == pytest.approx(
        np.log([3 / 6 * 5, 2 / 6 * 5 / 2, 1 / 6 * 5 / 2, 1])
    )


def test_coordinate_descent_converges_to_optimum():
    rng, cost = np.random.default_rng(0), 0.7
    indicators = rng.random((80, 12)) < 0.5
    signs = rng.choice([-1.0, 1.0], 80)
    examples = [np.flatnonzero(row) for row in indicators]
    ratios = quality.log_count_ratios(examples, signs)
    weights, bias = quality.dual_coordinate_descent(examples, signs, ratios, cost)

    scaled = indicators * ratios[:12]
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    signed = signs[:, None] * np.column_stack([scaled, np.ones(80)])
    solution = np.append(weights[:12], bias)
    primal = solution @ solution / 2 + cost * np.maximum(0, 1 - signed @ solution).sum()
    duals = np.zeros(80)
    for _ in range(20_000):
        duals = np.clip(duals + 0.005 * (1 - signed @ (signed.T @ duals)), 0, cost)
    lower_bound = duals.sum() - np.sum((signed.T @ duals) ** 2) / 2
    assert lower_bound <= primal <= 1.01 * lower_bound
