"""Test speculative byte-pair encoding against the tokenizers library and a naive merge loop."""

import hashlib
import json
import random
import struct
from itertools import pairwise, product
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from answerpace.llm import queries, word_cache
from answerpace.llm.bpe import BytePairCodec, Vocabulary
from answerpace.llm.bpe_merges import MergeTable
from answerpace.llm.word_cache import tokenizer_path
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_physical_plan,
    read_stored_rows,
)

EDGE_CASE_CHARS = [*" \t\n\r\x0b\x1c\x85\xa0\u2003\u2028\u3000'àéß5²!😀.,z"]
EDGE_CASE_CHARS += ["'s", "'ll", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=4), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(json.loads(Path(path).read_text(encoding="utf-8")))


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_encodes_like(library, vocabulary, texts):
    expected = [
        pack_token_ids(encoding.ids)
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_query_matches_reference_tokenizer(spark, corpus, library):
    expected = []
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    result = queries.byte_pair_digests(spark, corpus)
    assert_same_rows(rows(result), expected)
    assert get_physical_plan(result).count(
        "over_texts("
    ) == 1 and "Exchange" not in get_physical_plan(result)


def test_column_encode_decode_round_trip(spark, path):
    codec = BytePairCodec(spark, path)
    decoded_df = documents(spark, edge_case_rows()).select(
        "doc_id", codec.decode(codec.encode("text"))
    )
    assert_same_rows(
        rows(decoded_df), [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_arbitrary_text_matches_reference_tokenizer(
    library, vocabulary, texts
):
    assert_encodes_like(library, vocabulary, texts)


def test_encodes_whitespace_and_special_token_combinations(library, vocabulary):
    fragments = [" ", "\n", "\xa0", "\u2003", "à", "'s", "<|endoftext|>"]
    assert_encodes_like(
        library, vocabulary, ["".join(combo) for combo in product(fragments, repeat=5)]
    )


def test_encodes_very_long_words(library, vocabulary):
    letters = "".join(random.Random(0).choices("aeinst", k=100_000))
    assert_encodes_like(
        library, vocabulary, [letters, "a" * 100_001, " " * 9_999, "=" * 9_999]
    )


def test_full_cache_does_not_affect_encoding(library, vocabulary):
    with mock.patch.object(word_cache, "_MAX_WORDS", 2):
        for text in ("one two three four", "four three five", "one two"):
            assert_encodes_like(library, vocabulary, [text])


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260) | st.just(2**32 - 1)))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(library, vocabulary, ids):
    decoded = vocabulary.decode(pa.array([pack_token_ids(ids), None])).to_pylist()
    assert decoded == [library.decode(ids, skip_special_tokens=False), ""]


def test_falls_back_to_merge_only_for_mispredicted_words(vocabulary, small_site):
    texts = [text for (text,) in read_stored_rows(small_site, "documents", "text")[:50]]
    words = sorted(set(" ".join(texts).encode().split()))
    merge_table = vocabulary.merges
    mispredicted = [
        word for word in words if merge_table.propose(word) != merge_table.merge(word)
    ]
    with mock.patch.object(merge_table, "merge", wraps=merge_table.merge) as merge_spy:
        merge_table.encode(words)
    assert [call.args[0] for call in merge_spy.call_args_list] == mispredicted
    assert 0 < len(mispredicted) < len(words)


@pytest.mark.parametrize("seed", range(12))
def test_random_merge_tables_match_naive_bpe(seed):
    """Random merge rules produce many ties and tokens that do not encode to themselves."""
    rng = random.Random(seed)
    known_tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(known_tokens), rng.choice(known_tokens)
        if len(token := b"".join(pair)) < 7 and token not in known_tokens:
            merges.append(pair)
            known_tokens.append(token)
    tokens = [bytes([byte]) for byte in range(256)] + known_tokens[2:]
    merge_table = MergeTable(
        dict(enumerate(tokens)), [tuple(map(tokens.index, rule)) for rule in merges]
    )

    def encode_naive(word):
        parts = [bytes([byte]) for byte in word]
        while candidates := [
            (merges.index(p), pos)
            for pos, p in enumerate(pairwise(parts))
            if p in merges
        ]:
            _, pos = min(candidates)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return list(map(tokens.index, parts))

    words = [
        bytes(combo) for size in range(10) for combo in product(b"ab", repeat=size)
    ]
    assert merge_table.encode(words) == list(map(encode_naive, words))


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, tokenizer_path(queries.PACKING_TOKENIZER))
