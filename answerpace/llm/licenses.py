"""Detect licence texts and notices in documents.

An inverted index maps the templates' winnowed fingerprints to their positions. The index is
broadcast and probed with each document's fingerprints. Where enough hits for a template fall near
the same diagonal, a banded word-level alignment verifies the match. Hits before and after that
alignment are then aligned too, as they may belong to other occurrences. The scan is a single pass
over the texts with no shuffle.

Short templates have too few winnowed fingerprints to tolerate edits, so they are indexed by anchor
words instead. Using one more anchor than the number of words a match may omit guarantees that every
match contains at least one.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from answerpace.llm.alignment import MATCH_SCORE, EDIT_PENALTY, Alignment, align_in_band
from answerpace.llm.batches import expand_ranges, map_texts
from answerpace.llm.license_templates import TEMPLATES, Template
from answerpace.llm.winnowing import GUARANTEE_THRESHOLD, NormalizedTexts

MAX_TEMPLATE_CHARACTERS = 10_000_000

# Hits on a template are grouped while consecutive diagonals differ by at most this many characters.
_MAX_DRIFT = 200
_SHORT_TEMPLATE_WORDS = 100
_PREFILTER_BITS = 20

_MATCHES = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "template": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "matched_words": pa.int32(),
            "coverage": pa.float64(),
            "score": pa.int32(),
        }
    )
)


class Match(NamedTuple):
    """One occurrence of a template in a text."""

    license: str
    template: str
    start: int
    end: int
    matched_words: int
    coverage: float
    score: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row per text span that matches at least ``min_coverage`` of a template's words.

    Rows contain ``doc_id`` and the fields of :class:`Match`. ``start`` and ``end`` are zero-based
    code point offsets, with ``end`` exclusive. Among overlapping matches, the one with the highest
    alignment ``score`` is kept, and ties go to the earlier template. Null and empty texts produce
    no rows; duplicate rows produce duplicate matches.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        return pa.array(broadcast_index.value.scan(decoded), _MATCHES)

    matches = map_texts("text", scan_batch, from_arrow_type(_MATCHES).simpleString())
    return docs.select("doc_id", F.inline(matches))


class TemplateIndex:
    """A sorted inverted index from fingerprint to template and position."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"The templates exceed {MAX_TEMPLATE_CHARACTERS} characters"
            )
        self._templates = list(templates)
        self._min_coverage = min_coverage
        normalized = NormalizedTexts([template.text for template in templates])
        keywords = NormalizedTexts([template.key_words for template in templates])
        self._words = [normalized.words(i) for i in range(len(templates))]
        self._key_words = [set(keywords.words(i)[0]) for i in range(len(templates))]
        self._drifts = np.minimum(np.diff(normalized.offsets) // 2, _MAX_DRIFT)

        positions, hashes = normalized.fingerprints()
        counts = np.bincount(normalized.text_at(positions), minlength=len(templates))
        if not counts.all():
            raise ValueError(
                f"A template needs at least {GUARANTEE_THRESHOLD} letters and digits"
            )
        lengths = np.array([len(words) for words, _ in self._words], np.int64)
        is_short = lengths <= _SHORT_TEMPLATE_WORDS
        # A winnowed hash spans about four words. Require half of those expected to survive edits.
        self._needed = np.where(is_short, 1, counts * min_coverage**4 / 2)

        is_winnowed = ~is_short[normalized.text_at(positions)]
        starts, word_hashes = normalized.word_fingerprints()
        anchors = [
            start for i in np.flatnonzero(is_short) for start in self._anchors(i)
        ]
        is_anchor = np.isin(starts, anchors)
        positions = np.concatenate([positions[is_winnowed], starts[is_anchor]])
        hashes = np.concatenate([hashes[is_winnowed], word_hashes[is_anchor]])

        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._positions = positions[order]
        self._owners = normalized.text_at(self._positions)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> (32 - _PREFILTER_BITS)] = True

    def scan(self, texts: list[str]) -> list[list[Match]]:
        """Return the matches in each text, ordered by position."""
        normalized = NormalizedTexts(texts)
        matches = [[] for _ in texts]
        for text_id, candidates in self._candidates(normalized).items():
            matches[text_id] = _remove_overlaps(
                list(self._verify(normalized, text_id, candidates))
            )
        return matches

    def _anchors(self, template_id: int) -> np.ndarray:
        """Return the offsets of a template's longest words, one more than a match may omit."""
        words, offsets = self._words[template_id]
        meets_coverage = np.arange(len(words) + 1) / len(words) >= self._min_coverage
        return offsets[
            np.argsort(-np.diff(offsets), kind="stable")[: meets_coverage.sum()]
        ]

    def _candidates(self, normalized: NormalizedTexts) -> dict[int, list[tuple]]:
        """Return each text's candidate templates, with hit positions in the text and template."""
        fingerprints = zip(normalized.fingerprints(), normalized.word_fingerprints())
        positions, hashes = map(np.concatenate, fingerprints)
        mask = self._sieve[hashes >> (32 - _PREFILTER_BITS)]
        bounds = [
            np.searchsorted(self._hashes, hashes[mask], side)
            for side in ("left", "right")
        ]
        hit_idx, entry_idx = expand_ranges(*bounds)
        pos = positions[mask][hit_idx]
        template_pos = self._positions[entry_idx]
        hits = np.array(
            [
                normalized.text_at(pos),
                self._owners[entry_idx],
                pos - template_pos,
                pos,
                template_pos,
            ]
        )
        text_ids, template_ids, diagonals, pos, template_pos = hits[
            :, np.lexsort(hits[2::-1])
        ]

        is_boundary = np.ones(len(text_ids) + 1, bool)
        has_drifted = np.diff(diagonals) > self._drifts[template_ids[1:]]
        is_boundary[1:-1] = (
            (np.diff(text_ids) != 0) | (np.diff(template_ids) != 0) | has_drifted
        )
        boundaries = np.flatnonzero(is_boundary)
        has_enough_hits = (
            np.diff(boundaries) >= self._needed[template_ids[boundaries[:-1]]]
        )

        candidates = defaultdict(list)
        for start, stop in zip(
            boundaries[:-1][has_enough_hits], boundaries[1:][has_enough_hits]
        ):
            candidates[text_ids[start]].append(
                (template_ids[start], pos[start:stop], template_pos[start:stop])
            )
        return candidates

    def _verify(
        self, normalized: NormalizedTexts, text_id: int, candidates: list[tuple]
    ) -> Iterator[Match]:
        words, offsets = normalized.words(text_id)
        vocabulary = set(words)
        for template_id, pos, template_pos in candidates:
            if not self._may_match(template_id, vocabulary):
                continue
            (template_words, template_offsets), keywords = (
                self._words[template_id],
                self._key_words[template_id],
            )
            word_indices = offsets.searchsorted(pos, "right") - 1
            seeds = np.array(
                [
                    word_indices,
                    word_indices
                    - template_offsets.searchsorted(template_pos, "right")
                    + 1,
                ]
            )
            for score, pairs in self._alignments(
                template_id, words, *seeds[:, word_indices.argsort()]
            ):
                coverage = len(pairs) / len(template_words)
                has_keywords = keywords.issubset(template_words[i] for i, _ in pairs)
                if has_keywords and coverage >= self._min_coverage:
                    span = normalized.span(
                        text_id, offsets[pairs[0][1]], offsets[pairs[-1][1] + 1]
                    )
                    template = self._templates[template_id]
                    yield Match(
                        template.license,
                        template.name,
                        *span,
                        len(pairs),
                        coverage,
                        score,
                    )

    def _alignments(
        self,
        template_id: int,
        words: list[str],
        word_indices: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[Alignment]:
        """Yield disjoint alignments of a template, seeded by hits at the sorted ``word_indices``.

        Each aligned span is excluded, and the search continues on each side that has enough hits.
        """
        template_words = self._words[template_id][0]
        # Hits do not bound a match's drift, so allow as many gaps as its maximum score can offset.
        margin = len(template_words) * MATCH_SCORE // EDIT_PENALTY
        pending_spans = [(0, len(words))]
        while pending_spans:
            start, stop = pending_spans.pop()
            low, high = word_indices.searchsorted([start, stop])
            if high - low < max(self._needed[template_id], 1):
                continue
            seeds = diagonals[low:high]
            middle = (low + high) // 2
            min_diagonal = int(seeds.min()) - margin
            max_diagonal = int(seeds.max()) + margin
            offset = max(start, min_diagonal)
            window = words[offset : min(stop, max_diagonal + len(template_words))]
            if not self._may_match(template_id, set(window)):
                continue
            band = range(min_diagonal - offset, max_diagonal - offset + 1)
            score, pairs = _align_near_seed(
                template_words, window, band, int(diagonals[middle]) - offset, margin
            )
            pairs = [(i, j + offset) for i, j in pairs]
            consumed = [j for _, j in pairs] or [int(word_indices[middle])]
            pending_spans += [(start, consumed[0]), (consumed[-1] + 1, stop)]
            if pairs:
                yield Alignment(score, pairs)

    def _may_match(self, template_id: int, vocabulary: set[str]) -> bool:
        """Check that ``vocabulary`` has all of a template's keywords and enough of its words."""
        template_words = self._words[template_id][0]
        return (
            self._key_words[template_id] <= vocabulary
            and sum(word in vocabulary for word in template_words) / len(template_words)
            >= self._min_coverage
        )


def _align_near_seed(
    template_words: list[str], words: list[str], band: range, seed: int, margin: int
) -> Alignment:
    """Return the best alignment in a window of ``band`` around the seed diagonal.

    The window may truncate a match, so it is recentred on each new alignment until the score stops
    improving. An exact match needs only the seed diagonal.
    """
    radius = len(template_words) + margin
    best = align_in_band(template_words, words, range(seed, seed + 1))
    diagonals, searched = [seed], range(0)
    while best.score < MATCH_SCORE * len(template_words):
        window = range(
            max(band.start, min(diagonals) - radius),
            min(band.stop, max(diagonals) + radius + 1),
        )
        if window[0] in searched and window[-1] in searched:
            break
        alignment = align_in_band(template_words, words, window)
        if not alignment.matches or (searched and alignment.score <= best.score):
            break
        best = alignment
        searched = window
        diagonals = [j - i for i, j in alignment.matches]
    return best


def _remove_overlaps(matches: list[Match]) -> list[Match]:
    is_covered = np.zeros(max((match.end for match in matches), default=0), bool)
    selected = []
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage)):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda m: m.start)
