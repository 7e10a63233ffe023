"""Test that packing preserves all tokens, respects sequence capacity and wastes little space."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from answerpace.llm import queries
from answerpace.llm.packing import assemble_sequences, pack_pieces, token_pieces
from answerpace.llm.packing_plan import (
    Pattern,
    pack_best_fit,
    pack_exact_fit,
    plan_sequences,
)
from answerpace.llm.word_cache import tokenizer_path
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, read_stored_rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PACKING_TOKENIZER)


def reference_pieces(path, docs, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def reference_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        if candidate_gaps := [gap for gap in gaps if gap >= length]:
            gaps.remove(min(candidate_gaps))
        gaps.append(min(candidate_gaps, default=capacity) - length)
    return len(gaps)


def count_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(size <= capacity for size in sequence_lengths.values())
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_query_packs_reference_tokens_into_fewest_sequences(spark, corpus, path):
    pieces = list(
        reference_pieces(
            path, read_stored_rows(corpus, "documents", "doc_id", "text"), 4096
        )
    )
    result = rows(queries.packed_sequences(spark, corpus))
    assert_same_rows(
        [row[:5] for row in result], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    num_sequences = count_sequences([(*row[5:], row[3]) for row in result], 4096)
    assert num_sequences == math.ceil(sum(piece[3] for piece in pieces) / 4096)


def test_per_word_tokenization_matches_full_text_tokenization(spark, path):
    fragments = [" ", "\n", "\u2003", "\u0301", "ΟΣ", "e", ".", "'S", "<|endoftext|>"]
    docs = list(enumerate("".join(combo) for combo in product(fragments, repeat=4)))
    pieces_df = token_pieces(documents(spark, docs), path, 1, capacity=3)
    assert_same_rows(rows(pieces_df), list(reference_pieces(path, docs, 3)))


def test_tokenizes_full_text_when_tokens_span_word_boundaries(spark, tmp_path):
    vocabulary = {"a": 0, " ": 2, "a ": 3}
    Tokenizer(BPE(vocabulary, [("a", " ")])).save(f"{tmp_path}/spanning.json")
    pieces_df = token_pieces(
        documents(spark, [(1, "aa aa")]), f"{tmp_path}/spanning.json", 1
    )
    assert rows(pieces_df, "ids") == [(struct.pack("<5I", 0, 3, 0, 0, 1),)]


def test_assembled_sequences_preserve_all_pieces(spark, path):
    docs = [(n, "word " * n) for n in range(40)] + [(None, None), (5, "word " * 5)]
    packed_df = pack_pieces(token_pieces(documents(spark, docs), path, 1, 16), 16)
    actual = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in rows(assemble_sequences(packed_df))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 16])
    ]
    assert_same_rows(
        actual, [(piece[0], piece[4]) for piece in reference_pieces(path, docs, 16)]
    )


def test_handles_skewed_piece_lengths(spark):
    rng = random.Random(0)
    lengths = [37 if n % 3 == 0 else rng.randint(1, 512) for n in range(30_000)]
    pieces_df = spark.createDataFrame(
        pa.table({"doc_id": range(30_000), "length": lengths})
    )
    extra_columns = [
        F.lit(0).alias(name) for name in ("piece", "offset", *CONFLICTING_COLUMNS)
    ]
    placements = rows(
        pack_pieces(pieces_df.select("*", *extra_columns), 512),
        "sequence_id",
        "offset",
        "length",
    )
    assert len(placements) == 30_000
    assert count_sequences(placements, 512) < sum(
        pattern.times for pattern in pack_best_fit(Counter(lengths), 512)
    )


def test_rejects_pieces_exceeding_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(pieces_df, 8)


def test_exact_fit_fills_gaps_with_up_to_three_available_pieces():
    patterns, residual = pack_exact_fit(
        {90: 2, 10: 1, 73: 1, 14: 1, 13: 1, 52: 2, 16: 4}, 100
    )
    assert patterns == [
        Pattern(((90, 1), (10, 1)), 1),
        Pattern(((73, 1), (14, 1), (13, 1)), 1),
        Pattern(((52, 1), (16, 3)), 1),
    ]
    assert residual == {90: 1, 52: 1, 16: 1}


def test_exact_fit_uses_fewer_sequences_than_best_fit_at_scale():
    counts = {51: 6 * 10**11, 27: 6 * 10**11, 26: 6 * 10**11, 23: 12 * 10**11}
    assert sum(pattern.times for pattern in plan_sequences(counts, 100)) == 9 * 10**11
    assert sum(pattern.times for pattern in pack_best_fit(counts, 100)) == 11 * 10**11


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_plan_covers_all_pieces_and_is_no_worse_than_best_fit(lengths):
    plan = plan_sequences(Counter(lengths), 40)
    packed_counts = Counter()
    for runs, repeats in plan:
        assert sum(length * num_pieces for length, num_pieces in runs) <= 40
        for length, num_pieces in runs:
            packed_counts[length] += num_pieces * repeats
    assert packed_counts == Counter(lengths)
    assert sum(
        pattern.times for pattern in pack_best_fit(packed_counts, 40)
    ) == reference_best_fit(lengths, 40)
    assert sum(pattern.times for pattern in plan) <= reference_best_fit(lengths, 40)
