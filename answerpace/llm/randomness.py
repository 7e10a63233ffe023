"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Both models are trained on character n-gram counts that Spark aggregates from labelled samples. The
alphabet is fixed, so the size of the counts and models is independent of the number of samples.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.columns import evaluate_once
from answerpace.llm.tables import downsample_by_key

ALPHABET = string.ascii_letters + string.digits + "+/_-"
ORDER = 2

# Common words in identifiers. These supply code vocabulary when a corpus contains only prose.
CODE_WORDS = """
    abstract access account adapter add address application array async attribute auth backup base
    batch block buffer build builder button cache callback change check class client close code
    column command common component config connection content context control convert copy count
    create current data database default delete description dialog directory display document
    download element error event exception execute export factory field file filter format function
    get global graph group handler header helper http image import index info input instance
    interface item java json key layout length library link list load local lock login manager map
    max message method model module name network new node number object option order output package
    page parse path pixel point process project property provider proxy public query queue read
    record remove request resource response result row schema search server service session set
    size source start state status stream string support system table task test text thread time
    type update url user util value version view widget window with worker write xml zone
""".split()

# Symbol 0 represents both the start of a string and any character outside the alphabet.
_START = "^"
_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.zeros(256, np.int64)
_BYTE_TO_SYMBOL[list(ALPHABET.encode())] = np.arange(1, _SYMBOLS)

# Smoothing weights the next lower-order model by a fixed pseudocount plus a fraction of the context
# count. The fraction prevents frequent words from driving all other probabilities to zero.
_PRIOR_WEIGHT = 100
_PRIOR_SHARE = 0.2
_WORDS_PER_SAMPLE = 4
_SAMPLES_PER_TEXT = 4
_CODE_SAMPLES = 12_000
_RANDOM_LENGTH = 32


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character given its context."""

    log_ratios: np.ndarray
    min_total: float = 10.0
    min_per_character: float = 0.3

    def log_likelihood_ratios(self, tokens: list[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio (random vs. ordinary), in nats."""
        lengths = np.fromiter(map(len, tokens), np.int64)
        symbols = _encode_symbols("".join(_START * ORDER + token for token in tokens))
        ngrams = tuple(symbols[i : len(symbols) - ORDER + i] for i in range(ORDER + 1))
        prefix_sums = np.concatenate(
            [[0], np.cumsum(self.log_ratios[ngrams], dtype=float)]
        )
        ends = np.cumsum(lengths + ORDER) - ORDER
        return prefix_sums[ends] - prefix_sums[ends - lengths]

    def is_random(self, tokens: list[str]) -> np.ndarray:
        """Return whether each token's score meets both the total and per-character thresholds."""
        thresholds = self.min_per_character * np.fromiter(map(len, tokens), np.int64)
        return self.log_likelihood_ratios(tokens) >= np.maximum(
            thresholds, self.min_total
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on ``sample`` strings labelled by ``is_random``.

    Rows with a null are ignored. A model trained on empty input classifies no token as random.
    """
    normalized = F.regexp_replace("sample", f"[^{ALPHABET}]", _START)
    ngrams = F.regexp_extract_all(
        F.concat(F.lit(_START * ORDER), normalized), F.lit(f"(?=(.{{{ORDER + 1}}}))")
    )
    ngram_counts = (
        samples.filter(F.isnotnull("is_random"))
        .select(
            F.col("is_random").cast("int").alias("label"),
            F.explode(ngrams).alias("gram"),
        )
        .groupBy("label", "gram")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[_SYMBOLS] * (ORDER + 1)))
    symbols = _encode_symbols("".join(ngram_counts["gram"].to_pylist())).reshape(
        -1, ORDER + 1
    )
    counts[ngram_counts["label"].to_numpy(), *symbols.T] = ngram_counts[
        "count"
    ].to_numpy()
    ordinary_probs, random_probs = map(_transition_probabilities, counts)
    return RandomnessModel(np.log(random_probs / ordinary_probs).astype(np.float32))


def labelled_samples(docs: DataFrame, max_documents: int = 3_000) -> DataFrame:
    """Generate synthetic training samples from an unlabelled corpus.

    Ordinary samples combine words from at most ``max_documents`` texts and from ``CODE_WORDS``
    using common identifier naming conventions, with some numbers, dates and table borders. Random
    samples are digests in encodings commonly used for keys. Texts are sampled by content, so null
    or duplicate ids have no effect and duplicate texts count once. Texts without words yield no
    samples, and an empty corpus still yields the ``CODE_WORDS`` samples.
    """
    words = F.regexp_extract_all("text", F.lit(r"\b([A-Za-z]{2,30})\b"))
    sampled_words = (
        downsample_by_key(docs.select("text"), "text", max_documents)
        .select("draw", evaluate_once(words).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(_SAMPLES_PER_TEXT))))
    )
    # Select words map-side so that only short phrases are shuffled.
    max_phrases = max_documents * _SAMPLES_PER_TEXT
    phrases = (
        _build_phrases(sampled_words)
        .distinct()
        .orderBy("draw", "turn")
        .limit(max_phrases)
    )
    code_words = docs.sparkSession.range(_CODE_SAMPLES, numPartitions=1).select(
        "id", F.split(F.lit(" ".join(CODE_WORDS)), " "), F.lit(0)
    )
    seed_rows = phrases.union(
        _build_phrases(code_words.toDF("draw", "words", "turn"))
    ).withColumn("digest", F.sha2(F.concat_ws(" ", "draw", "turn"), 384))
    samples_by_label = F.create_map(
        F.lit(False), _identifier(), F.lit(True), _random_string()
    )
    return seed_rows.select(F.explode(samples_by_label).alias("is_random", "sample"))


def _build_phrases(df: DataFrame) -> DataFrame:
    words = [
        _seeded_choice(F.col("words"), f"word {i}") for i in range(_WORDS_PER_SAMPLE)
    ]
    return df.select("draw", "turn", F.lower(F.concat_ws(" ", *words)).alias("phrase"))


def _identifier() -> Column:
    phrase = F.col("phrase")
    title_case = F.initcap("phrase")
    styles = [
        (phrase, ""),
        (phrase, "_"),
        (phrase, "-"),
        (phrase, "/"),
        (title_case, ""),
        (title_case, "_"),
        (F.concat(F.substring(phrase, 1, 1), F.substr(title_case, F.lit(2))), ""),
        (F.upper(phrase), ""),
        (F.upper(phrase), "_"),
    ]
    names = [
        F.replace(words, F.lit(" "), F.lit(separator)) for words, separator in styles
    ]
    name = _seeded_choice(F.array(*names), "style")
    digits = F.pmod(F.xxhash64("digest"), F.lit(10**18))
    day = (digits % 20_000).cast("int")
    date = F.replace(
        F.date_from_unix_date(day),
        F.lit("-"),
        _seeded_choice(F.lit([*"-/_", ""]), "date"),
    )
    border = F.repeat(_seeded_choice(F.lit([*"--_/+"]), "rule"), day % 12 + 1)
    variants = [
        F.concat(name, day),
        F.concat_ws(" ", name, date),
        F.concat_ws(" ", date, name, day % 100),
        F.format_string("  %s  ", name),
        F.format_string("+%s+%s+", border, border),
        digits.cast("string"),
    ]
    # Pad the choices with nulls so that most rows fall back to the plain name.
    variant = _seeded_choice(
        F.array(*variants, *[F.lit(None)] * 2 * len(variants)), "form"
    )
    return F.coalesce(
        F.replace(variant, F.lit(" "), _seeded_choice(F.lit([*"-/_"]), "joint")), name
    )


def _random_string() -> Column:
    base64 = F.base64(F.unhex("digest"))
    base62 = F.translate(base64, "+/", "")
    encodings = F.array(
        "digest",
        F.upper("digest"),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.lower(base62),
        F.upper(base62),
    )
    return F.substring(_seeded_choice(encodings, "alphabet"), 1, _RANDOM_LENGTH)


def _seeded_choice(choices: Column, salt: str) -> Column:
    """Select an array element deterministically by hashing the row's seed with ``salt``."""
    index = F.pmod(F.xxhash64("draw", "turn", F.lit(salt)), F.size(choices))
    return F.get(choices, index.cast("int"))


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | context), smoothed by interpolating with lower-order models."""
    lower_order = (
        _transition_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _SYMBOLS
    )
    totals = counts.sum(axis=-1, keepdims=True)
    prior_weight = _PRIOR_WEIGHT + _PRIOR_SHARE * totals
    return (counts + prior_weight * lower_order) / (totals + prior_weight)


def _encode_symbols(text: str) -> np.ndarray:
    return _BYTE_TO_SYMBOL[
        np.frombuffer(text.encode("ascii", errors="replace"), np.uint8)
    ]
