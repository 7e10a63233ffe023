"""Test that block-based deduplication gives texts the same identity if and only if they are equal."""

from itertools import product
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from answerpace.llm import exact_copies, queries
from answerpace.llm.exact_copies import exact_duplicates, text_identities
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import documents, sql_result

# All strings of up to six characters, covering shared prefixes, swapped blocks and trailing remainders.
ALL_SHORT_TEXTS = [
    "".join(chars) for size in range(7) for chars in product("aA\0", repeat=size)
]


def assert_identities_match_texts(identities, texts):
    pairs = {(identity, texts[doc_id]) for doc_id, identity in identities}
    assert len(identities) == len(texts)
    assert len(pairs) == len(set(texts)) == len({identity for identity, _ in pairs})


def test_query_matches_reference_sql(spark, corpus):
    expected = sql_result(corpus, queries.EXACT_DUPLICATES_SQL)
    assert_same_rows(rows(queries.exact_duplicates(spark, corpus)), expected)


@pytest.mark.parametrize(("block_bytes", "fold_case"), [(1, False), (2, True)])
def test_identities_match_iff_texts_are_equal(spark, block_bytes, fold_case):
    texts = ALL_SHORT_TEXTS * 2
    identities_df = text_identities(
        documents(spark, enumerate(texts)), fold_case, block_bytes
    )
    normalized_texts = [text.lower() if fold_case else text for text in texts]
    assert_identities_match_texts(
        rows(identities_df, "doc_id", "identity"), normalized_texts
    )


def test_identities_are_unaffected_by_hash_collisions(spark):
    with mock.patch.object(
        F, "xxhash64", lambda *columns: F.isnull(columns[0]).cast("long")
    ):
        identities_df = text_identities(
            documents(spark, enumerate(ALL_SHORT_TEXTS)), False, 2
        )
    assert_identities_match_texts(
        rows(identities_df, "doc_id", "identity"), ALL_SHORT_TEXTS
    )


def test_long_texts_differing_in_last_byte_are_not_duplicates(spark):
    prefix = "x" * 2**20
    groups_df = exact_duplicates(
        documents(spark, enumerate([prefix + "a", prefix + "b", prefix + "A"]))
    )
    assert sorted(rows(groups_df, "doc_id", "keep_id")) == [(0, 2), (1, 1), (2, 2)]


def test_repeated_blocks_are_deduplicated_within_batch():
    batch = pa.record_batch({"doc_id": range(1_000), "text": ["abcdefgh"] * 1_000})
    with mock.patch.object(exact_copies, "TaskContext") as task_context:
        task_context.get().partitionId.return_value = 0
        (blocks,) = exact_copies._split_into_blocks([batch], True, 4)
    assert blocks["block"].drop_null().to_pylist() == [b"abcd", b"efgh"]
    assert blocks["witness"].to_pylist() == [None, None] + [0, 1] * 999
