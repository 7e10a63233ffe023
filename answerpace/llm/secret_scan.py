"""Detect and redact credentials.

Regular expressions detect secrets with known formats. Other long tokens are scored by two
character-level Markov models, one for random strings and one for ordinary identifiers, and are
flagged if they are much more likely under the random model. Scanning is a single pass over the
texts with no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.columns import ColumnOrName
from answerpace.llm.batches import map_texts
from answerpace.llm.randomness import RandomnessModel

REDACTED = "[REDACTED]"

# Maps each kind to (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
    "random": (r"([A-Za-z0-9+/_-]{16,}={0,2})", 16),
}
MODEL_KIND = "random"
PATTERN_KINDS = [kind for kind in PATTERNS if kind != MODEL_KIND]

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int


def secret_spans(text: ColumnOrName, model: RandomnessModel) -> Column:
    """Return the secrets in the full text as an array of ``(kind, start, end)`` structs.

    Offsets are zero-based code points, and the end is exclusive. Spans are ordered by start and
    then by kind. A span covers the full match, so for an assignment it includes both the name and
    the value. Matches from different patterns may overlap, but the model only adds spans that no
    pattern covers. A null or empty text yields an empty array.
    """
    model_bc = SparkSession.active().sparkContext.broadcast(model)

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan(texts, model_bc.value)
        return pa.array(
            [[span._asdict() for span in spans] for spans in spans_by_row], _SPANS
        )

    return map_texts(
        text, scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, marker: str = REDACTED
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``. Overlapping secrets share one marker.

    For assignments, only the value is redacted. All other text and all other columns are unchanged,
    and a null text stays null.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def redact_batch(texts: pa.Array) -> pa.Array:
        rows = zip(texts, _scan(texts, model_bc.value))
        redacted = [
            _redact(_read(text), spans, marker) if spans else None
            for text, spans in rows
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(map_texts("text", redact_batch, "string"), "text")
    )


def _scan(texts: pa.Array, model: RandomnessModel) -> list[list[_Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind in PATTERNS:
        matches = list(_find_matches(texts, kind))
        if kind == MODEL_KIND:
            predictions = model.is_random(
                [match[1].rstrip("=") for _, match in matches]
            )
            matches = [
                candidate
                for candidate, is_random in zip(matches, predictions)
                if is_random
            ]
        for row_index, match in matches:
            spans_by_row[row_index].append(_Span(kind, *match.span(), match.start(1)))
    return [list(_sort_and_filter_spans(spans)) for spans in spans_by_row]


def _find_matches(texts: pa.Array, kind: str) -> Iterator[tuple[int, re.Match]]:
    """Yield leftmost non-overlapping matches, prefiltering rows with Arrow's fast regex engine."""
    pattern, min_length = PATTERNS[kind]
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in re.finditer(pattern, _read(texts[row_index]), re.ASCII):
            if len(match[1]) >= min_length:
                yield row_index, match


def _sort_and_filter_spans(spans: list[_Span]) -> Iterator[_Span]:
    max_end = 0
    for span in sorted(spans, key=lambda s: s.start):
        if span.kind != MODEL_KIND or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _redact(text: str, spans: list[_Span], marker: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.secret_start >= cursor:
            parts += [text[cursor : span.secret_start], marker]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _read(text: pa.Scalar) -> str:
    return text.as_py().decode(errors="replace")
