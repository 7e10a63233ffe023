"""Test secret patterns against reference regexes, and the Markov models on unseen tokens.

All credentials in this file are fake test values.
"""

import hashlib
import math
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.llm import queries
from answerpace.llm.randomness import labelled_samples, train_randomness_model
from answerpace.llm.secret_scan import redact_secrets, secret_spans
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    get_physical_plan,
    generate_prose,
    read_stored_rows,
    write_corpus,
)

BARE_KEY = "Zk8qX2vLp0Rw7TnB4yHs9JdQ3mVc"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)


@pytest.fixture(scope="module")
def model(spark, small_site):
    return train_randomness_model(
        labelled_samples(queries.read_documents(spark, small_site))
    )


def reference_findings(text):
    matches = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [(kind, *m.span()) for kind in matches for m in matches[kind]]
    spans.sort(key=lambda span: span[1])
    spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *map(len, matches.values()),
        hashlib.sha256(spans_str.encode()).hexdigest(),
        spans_str,
    )


def assert_patterns_agree(spark, data_dir):
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    result = queries.secret_findings(spark, data_dir)
    actual = [
        (
            *row[:5],
            ",".join(
                span for span in row[5].split(",") if not span.startswith("random")
            ),
        )
        for row in rows(result)
    ]
    assert_same_rows(
        actual, [(doc_id, *reference_findings(text or "")) for doc_id, text in docs]
    )
    assert get_physical_plan(result).count(
        "over_texts("
    ) == 1 and "Exchange" not in get_physical_plan(result)


def test_query_matches_reference_regexes(spark, corpus):
    assert_patterns_agree(spark, corpus)


def test_patterns_match_reference_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    parts = ["Token", "API_KEY", "apikey", "pa\u017fswd", "to\u212aen", "😀", "\n"]
    parts += ["AKIA", "AKIA7654321"]
    parts += [
        *" =:\"'",
        " = ",
        "secret=",
        "0123abcd",
        "abcdef0",
        "ABCDEFG",
        "1234567",
        "x.y-",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(3_000)]
    assert all(
        sum(reference_findings(text)[kind] for text in texts) > 50 for kind in range(3)
    )
    assert_patterns_agree(spark, write_corpus(tmp_path, enumerate(texts)))


def test_assignment_span_includes_name_and_value(spark, tmp_path):
    cases = [
        (f'é😀 Token = "{"0f" * 8}"', (1, 0, 1), "assign:3:28,hex:12:28"),
        (f'{{"my_api_key": "AKIA{"Q7" * 7}"}}', (1, 1, 0), "assign:5:34,access:16:34"),
        ("password=elevenchars passwd=twelve.chars", (1, 0, 0), "assign:21:40"),
        ("é " * 400_000 + "secret:twelve.chars", (1, 0, 0), "assign:800000:800019"),
    ]
    data_dir = write_corpus(tmp_path, enumerate(text for text, _, _ in cases))
    expected = [
        (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        for doc_id, (_, counts, spans_str) in enumerate(cases)
    ]
    assert_same_rows(rows(queries.secret_findings(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_model_flags_unseen_random_strings(model, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 48))) for _ in range(1_000)]
    assert model.is_random(keys).mean() >= 0.95


def test_model_has_low_false_positive_rate_on_unseen_identifiers(model):
    names = {
        name
        for scope in (F, DataFrame, SparkSession, np, pytest)
        for name in dir(scope)
    }
    names = sorted(name for name in names if len(name) >= 16)
    assert len(names) > 100 and model.is_random(names).mean() <= 0.01


def test_model_does_not_flag_separators_paths_or_dates(model):
    negatives = [
        "-" * 70,
        "+-----+---------+",
        "org/2021/05/how-to-bake",
        "2023-01-05/2023-02-11",
    ]
    assert not model.is_random(negatives).any()


def test_model_does_not_flag_ordinary_prose(spark, large_site, model):
    spans = queries.read_documents(spark, large_site).select(
        F.inline(secret_spans("text", model))
    )
    assert spans.filter("kind = 'random'").count() == 0


def test_log_likelihood_ratio_uses_smoothed_counts(spark):
    samples = [("aa", True), ("b", False), (None, True), ("zzz", None)]
    trained_model = train_randomness_model(
        spark.createDataFrame(samples, ["sample", "is_random"])
    )

    def smooth(count, total, lower_order_prob):
        return (count + (100 + total / 5) * lower_order_prob) / (
            total + 100 + total / 5
        )

    random_prob = smooth(1, 1, smooth(1, 1, smooth(2, 2, 1 / 67)))
    ordinary_prob = smooth(0, 1, smooth(0, 1, smooth(0, 1, 1 / 67)))
    ratios = trained_model.log_likelihood_ratios(["ab", "a", ""])
    assert ratios[1:] == pytest.approx([math.log(random_prob / ordinary_prob), 0])


def test_redaction_replaces_only_secrets(spark, model):
    cases = [
        (f'é😀 token = "{"0f" * 20}" ok', 'é😀 token = "[REDACTED]" ok'),
        (f"key {BARE_KEY}, AKIA{'Q7' * 8}.", "key [REDACTED], [REDACTED]."),
        ("filler " * 200_000 + BARE_KEY, "filler " * 200_000 + "[REDACTED]"),
        *[
            (text, text)
            for text in ("password: short", "createOrReplaceTempView", "", None)
        ],
    ]
    docs = documents(spark, [(None, text) for text, _ in cases * 2])
    expected = [
        (None, text, None, None, None, *CONFLICTING_COLUMNS) for _, text in cases * 2
    ]
    assert_same_rows(rows(redact_secrets(docs, model)), expected)


def test_model_adds_only_spans_not_covered_by_patterns(spark, model):
    docs = documents(spark, [(1, f"😀 {BARE_KEY} secret: {BARE_KEY}")])
    spans = rows(docs.select(F.inline(secret_spans("text", model))))
    assert spans == [("random", 2, 30), ("assign", 31, 67)]


def test_empty_corpus_trains_usable_model(spark):
    model = train_randomness_model(labelled_samples(documents(spark, [])))
    assert model.is_random([BARE_KEY, "createOrReplaceTempView"]).tolist() == [
        True,
        False,
    ]


@pytest.mark.parametrize("shared_id", [None, 7])
def test_duplicate_ids_and_texts_do_not_skew_samples(spark, shared_id):
    rng = random.Random(0)
    texts = [generate_prose(rng, 20) for _ in range(40)]
    with_duplicates = [(shared_id, text) for text in texts + texts[:3] * 20]
    samples, expected = (
        rows(labelled_samples(documents(spark, records), max_documents=30))
        for records in (with_duplicates, enumerate(texts))
    )
    keys = [sample for is_random, sample in samples if is_random]
    assert len(set(keys)) == len(keys)
    assert_same_rows(samples, expected)
