"""Vectorized text fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Texts are normalized to lowercase alphanumerics to ignore line wrapping, comment markers and
punctuation. Character n-grams of length ``GRAM_SIZE`` are hashed, and the minimum of every
``WINDOW_SIZE`` consecutive hashes is selected. Texts with a common substring of
``GUARANTEE_THRESHOLD`` characters therefore share a fingerprint.

A single edit can leave a short text without such a substring. Word fingerprints cover that case:
they use one-word grams and a window of one, so any shared word gives a shared fingerprint.
"""

from functools import cache
from itertools import pairwise

import numpy as np

GRAM_SIZE = 10
WINDOW_SIZE = 6
GUARANTEE_THRESHOLD = GRAM_SIZE + WINDOW_SIZE - 1

_HASH_BASE = np.uint32(0x9E3779B1)


class NormalizedTexts:
    """A batch of texts concatenated into one alphanumeric buffer. Positions index this buffer."""

    def __init__(self, texts: list[str]):
        code_points = np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
        normalized = _build_normalization_table().take(code_points, mode="clip")
        self._origins = np.flatnonzero(normalized != 0)
        self._characters = normalized.take(self._origins)
        self._text_origins = np.cumsum([0, *[len(text) + 1 for text in texts]])
        self.offsets = np.searchsorted(self._origins, self._text_origins)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the winnowed positions and hashes, ignoring windows that cross text boundaries."""
        num_windows = len(self._characters) - GUARANTEE_THRESHOLD + 1
        if num_windows <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        hashes = np.zeros(num_windows + WINDOW_SIZE - 1, np.uint32)
        for i in range(GRAM_SIZE):
            hashes += self._characters[i : i + len(hashes)]
            hashes *= _HASH_BASE

        min_hashes = hashes[:num_windows].copy()
        for i in range(1, WINDOW_SIZE):
            np.minimum(min_hashes, hashes[i : i + num_windows], out=min_hashes)
        boundary_windows = (
            self.offsets[1:-1, None] - np.arange(1, GUARANTEE_THRESHOLD)
        ).ravel()
        min_hashes[
            boundary_windows[(boundary_windows >= 0) & (boundary_windows < num_windows)]
        ] = 0

        is_selected = np.zeros(len(hashes), bool)
        for i in range(WINDOW_SIZE):
            is_selected[i : i + num_windows] |= (
                hashes[i : i + num_windows] == min_hashes
            )
        positions = np.flatnonzero(is_selected)
        return positions, hashes[positions]

    def word_fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start position and an order-independent hash of its characters."""
        starts = np.flatnonzero(np.diff(self._origins, prepend=-2) != 1)
        char_hashes = self._characters * _HASH_BASE
        char_hashes ^= char_hashes >> 15
        return (
            starts,
            np.add.reduceat(char_hashes, starts, dtype=np.uint32) * _HASH_BASE,
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, text_index: int) -> tuple[list[str], np.ndarray]:
        """Return a text's words and their boundaries: each start position, then the final end."""
        start, stop = self.offsets[text_index : text_index + 2]
        boundaries = np.flatnonzero(
            np.diff(self._origins[start:stop], prepend=-2, append=-2) != 1
        )
        text = self._characters[start:stop].tobytes().decode("utf-32-le")
        return [
            text[begin:end] for begin, end in pairwise(boundaries.tolist())
        ], boundaries + start

    def span(self, text_index: int, start: int, stop: int) -> tuple[int, int]:
        """Map a range of normalized positions to code point offsets in the original text."""
        text_start = self._text_origins[text_index]
        return int(self._origins[start] - text_start), int(
            self._origins[stop - 1] + 1 - text_start
        )


@cache
def _build_normalization_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to lowercase if alphanumeric, otherwise to 0."""
    normalized = (
        ord(char.lower()[0]) if char.isalnum() else 0
        for char in map(chr, range(1 << 16))
    )
    return np.fromiter(normalized, np.uint32)
