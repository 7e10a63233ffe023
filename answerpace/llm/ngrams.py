"""Vectorised extraction of hashed binary n-gram features from batches of texts.

A token is a run of letters, digits, line feeds or other visible characters. N-grams are built from
both the lowercased tokens and their *shapes*. Shapes encode capitalisation, numbers, punctuation
and consecutive repeats, so menus, all-caps text and repeated words produce similar features across
languages.
"""

import string

import numpy as np
import pyarrow as pa

from answerpace.llm.batches import flatten_bytes

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (2, 4, 8)

_SPACE, _BREAK, _LETTER, _DIGIT, _MARK, _TITLE, _UPPER, _REPEAT = range(8)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _SPACE
_BYTE_CLASSES[ord("\n")] = _BREAK
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# The multipliers are odd so that they are invertible modulo 2 ** 32.
_BYTE_BASE = 0x01000193
_TOKEN_BASE = np.uint32(0x9E3779B1)


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array with per-text offsets.

    Every text, even an empty one, also gets a feature for its log-bucketed token count.
    """
    token_hashes, shapes, token_counts = _tokens(*flatten_bytes(texts))
    row_ids = np.arange(len(texts) + 1)
    row_keys = (row_ids << FEATURE_BITS).astype(
        np.min_scalar_type(len(row_ids) << FEATURE_BITS)
    )
    token_row_keys = np.repeat(row_keys[:-1], token_counts)

    feature_keys = [row_keys[:-1] | np.frexp(token_counts)[1].astype(np.uint32)]
    for salt, (tokens, orders) in enumerate(
        [(token_hashes, WORD_ORDERS), (shapes, SHAPE_ORDERS)], 1
    ):
        ngrams = np.full(len(tokens) + 1, salt, np.uint32)
        for order in range(1, max(orders) + 1):
            ngrams = _mix_hashes(_mix_hashes(ngrams[:-1]) + tokens[order - 1 :])
            if order in orders:
                first = token_row_keys[: len(ngrams)]
                last = token_row_keys[order - 1 :]
                feature_keys.append(
                    (first | (ngrams >> (32 - FEATURE_BITS)))[first == last]
                )

    sorted_keys = np.sort(np.concatenate(feature_keys))
    unique_keys = sorted_keys[
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    ]
    return (unique_keys & (FEATURES - 1)).astype(np.int32), np.searchsorted(
        unique_keys, row_keys
    )


def _tokens(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise the texts and return token hashes, token shapes and per-text token counts."""
    byte_classes = _BYTE_CLASSES.take(data)
    lowercased = _LOWERCASE_TABLE.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    non_space_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[non_space_runs]
    ends = boundaries[non_space_runs + 1]

    token_hashes = _span_hashes(lowercased, starts, ends)
    shapes = np.where(byte_classes[starts] == _MARK, token_hashes, byte_classes[starts])
    shapes[lowercased[starts] != data[starts]] = _TITLE
    shapes[lowercased[ends - 1] != data[ends - 1]] = _UPPER
    token_counts = np.diff(np.searchsorted(starts, offsets))
    row_ids = np.repeat(np.arange(len(token_counts)), token_counts)
    shapes[1:][
        (token_hashes[1:] == token_hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ] = _REPEAT
    return token_hashes, shapes, token_counts


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes of byte ranges using prefix sums."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(data), base, np.uint32), dtype=np.uint32)
        for base in (_BYTE_BASE, pow(_BYTE_BASE, -1, 1 << 32))
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(data * powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 15)) * _TOKEN_BASE
