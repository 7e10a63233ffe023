"""Tokenization with a word-level cache, since most distinct words have been seen before.

Token ids are packed as contiguous little-endian unsigned 32-bit integers, the format that training
jobs read. Concatenating the token ids of words is therefore plain byte concatenation.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from answerpace.llm.batches import as_bytes, flatten_bytes, split_bytes

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 1 << 21

# A word starts at these delimiters: whitespace after non-whitespace, or punctuation after an
# ASCII letter.
WHITESPACE_CHARS = " \n"
PUNCTUATION_CHARS = ",."

# Non-ASCII code points that Unicode classifies as whitespace.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MAY_END_SPACE = np.zeros((256, 256), bool)
_MAY_END_SPACE[:, : ord(" ") + 1] = True
_MAY_END_SPACE[
    tuple(zip(*[chr(space).encode()[-2:] for space in _MULTIBYTE_SPACES]))
] = True
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

_MAX_WORDS = 600_000
_MAX_WORD_BYTES = 48


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """LRU cache of token ids per word that calls ``encode_words`` only for cache misses.

    A word includes its leading whitespace or punctuation, so the cache works with any tokenizer
    that already splits its input at those boundaries. A bounded number of words is stored in Arrow
    arrays, and eviction affects only performance.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = split_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return split_bytes(ids, id_offsets[np.searchsorted(boundaries, offsets)]).cast(
            pa.binary()
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._words, words)
        is_hit = indices.is_valid()
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = [
            word.decode(errors="replace")
            for word in words.take(miss_indices).to_pylist()
        ]
        ids = pa.concat_arrays(
            [self._ids.filter(is_hit), as_bytes(self._encode_words(new_words))]
        )
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_WORD_BYTES)
        self._words, self._ids = (
            pa.concat_arrays(
                [recent.filter(is_cacheable), cached.filter(indices.is_null())]
            )[:_MAX_WORDS]
            for recent, cached in [(words, self._words), (ids, self._ids)]
        )
        return ids


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions, punct_positions = (
        _positions(data[2:], chars) + 2
        for chars in (WHITESPACE_CHARS, PUNCTUATION_CHARS)
    )
    is_boundary[space_positions] = ~_MAY_END_SPACE[
        data[space_positions - 2], data[space_positions - 1]
    ]
    is_boundary[punct_positions] = _IS_LETTER[data[punct_positions - 1]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _positions(data: np.ndarray, chars: str) -> np.ndarray:
    return np.flatnonzero(np.logical_or.reduce([data == ord(char) for char in chars]))
