"""Encode and decode text columns with a byte-level BPE vocabulary.

Output matches the ``tokenizers`` library without added special tokens, truncation or padding. Only
its pre-tokenizer is used, so that letters and digits follow the same Unicode tables; token ids
come from :class:`~answerpace.llm.bpe_merges.MergeTable`. Neither operation requires a shuffle.
"""

import json
import re
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from answerpace.functions.columns import ColumnOrName
from answerpace.llm.batches import flatten_bytes, map_texts, split_bytes
from answerpace.llm.bpe_merges import MergeTable
from answerpace.llm.word_cache import (
    WHITESPACE_CHARS,
    ID_TYPE,
    PUNCTUATION_CHARS,
    SLICE_BYTES,
    WordCache,
)

# Vocabulary files store printable bytes as is and map the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PLACEHOLDER_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)

_is_single_pretoken = re.compile(r" ?[A-Za-z]+").fullmatch


class BytePairCodec:
    """Column functions for the vocabulary in a ``tokenizers`` JSON file.

    The file is read once and broadcast, so executors do not need a copy of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        vocabulary = Vocabulary(json.loads(Path(path).read_text(encoding="utf-8")))
        self._shared = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as packed little-endian uint32 token ids. Null yields no ids."""
        broadcast_vocab = self._shared
        return map_texts(
            text,
            lambda texts: broadcast_vocab.value.encode(texts),
            "binary",
            SLICE_BYTES,
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text, including special tokens. Null decodes to an empty string.

        Unknown ids are skipped, and bytes that are not valid UTF-8 become U+FFFD.
        """
        broadcast_vocab = self._shared
        return map_texts(
            ids, lambda values: broadcast_vocab.value.decode(values), "string"
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` text, using one Python worker per task."""
        broadcast_vocab = self._shared

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<ids: binary, decoded: string>", SLICE_BYTES
        )


class Vocabulary:
    """Encodes and decodes Arrow batches within a task."""

    def __init__(self, config: dict):
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        tokens = {
            vocab[token]: token.translate(_PLACEHOLDER_TO_BYTE).encode("latin-1")
            for token in vocab
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.merges = MergeTable(
            tokens, [(vocab[left], vocab[right]) for left, right in pairs]
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokens |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        token_bytes = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._splitter = ByteLevel(add_prefix_space=False)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._cache.encode(texts)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        data, offsets = flatten_bytes(encoded)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"Each id takes {ID_TYPE.itemsize} bytes")
        ids = np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        token_bytes, token_offsets = flatten_bytes(self._spellings.take(ids))
        texts = split_bytes(
            token_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.Array:
        split_words = [self._split(word) for word in words]
        pretokens = list(
            {pretoken for word in split_words for pretoken in word} - self._added.keys()
        )
        encoded = dict(
            zip(
                pretokens,
                self.merges.encode([pretoken.encode() for pretoken in pretokens]),
            )
        )
        encoded |= {content: [token_id] for content, token_id in self._added.items()}
        packed = {
            pretoken: struct.pack(f"<{len(ids)}I", *ids)
            for pretoken, ids in encoded.items()
        }
        return pa.array(
            [b"".join(map(packed.get, word)) for word in split_words], pa.binary()
        )

    def _split(self, word: str) -> list[str]:
        """Split a word into added tokens and pre-tokens. Merges never cross their boundaries."""
        if _is_single_pretoken(word) and not self._added_pattern.search(word):
            return [word]
        pretokens = []
        for part in self._added_pattern.split(word):
            if part in self._added:
                pretokens.append(part)
            else:
                spans = self._splitter.pre_tokenize_str(part)
                pretokens += [part[start:end] for _, (start, end) in spans]
        return pretokens


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not config["normalizer"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_unsupported_options = pre_tokenizer.get("add_prefix_space") or any(
        map(model.get, unsupported_options)
    )
    has_unsupported_tokens = any(
        set(token["content"]) & set(WHITESPACE_CHARS + PUNCTUATION_CHARS)
        or any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config["added_tokens"]
    )
    if (
        not is_plain_bpe
        or not is_byte_level
        or has_unsupported_options
        or has_unsupported_tokens
    ):
        raise ValueError("Only plain byte-level BPE without a normaliser is supported")
