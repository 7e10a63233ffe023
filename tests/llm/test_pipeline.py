"""Test that each pipeline stage transforms the corpus, preserving clean documents and the schema."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from answerpace.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, read_documents
from answerpace.llm.word_cache import ID_TYPE, tokenizer_path
from answerpace.workspace import materialize
from tests.comparing import rows
from tests.llm.corpora import documents, edge_case_rows, generate_prose, write_corpus

BANNER = "Accept all cookies to continue."


def test_each_stage_produces_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {n: generate_prose(rng, 150) for n in range(120)}
    low_quality = {
        n: " | ".join(generate_prose(rng, 150).split()) for n in range(200, 240)
    }
    texts = {n: f"{text}\n{BANNER}" if n < 30 else text for n, text in clean.items()}
    # This password is a fake test value.
    texts[50] += " password=not-a-real-one"
    duplicates = {300: clean[1], 301: clean[60].replace(" ", "  ")}
    records = [
        (n, text, f"site {n % 15}")
        for n, text in (texts | low_quality | duplicates).items()
    ]
    labels = [(n, int(n in clean)) for n in [*clean, *low_quality][::2]]
    data_dir = write_corpus(tmp_path, records, labels)

    stripped = clean | {50: texts[50]}
    redacted = clean | {50: f"{clean[50]} password=[REDACTED]"}
    docs = read_documents(spark, data_dir)
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [texts | duplicates, stripped | duplicates, stripped, redacted],
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert sorted(rows(docs, "doc_id", "text")) == sorted(expected.items())
    assert all(len(text) == n_chars for text, n_chars in rows(docs, "text", "n_chars"))
    assert sorted(rows(corpus_pipeline.run(spark, data_dir), "doc_id")) == [
        (n,) for n in clean
    ]


def test_cli_writes_token_ids_of_cleaned_texts(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: generate_prose(rng, 100 + 5 * n) for n in range(40)}
    records = [(n, f"{text}\n{BANNER}", f"site {n}") for n, text in clean.items()]
    data_dir = write_corpus(
        tmp_path, [*records, (99, clean[0])], [(n, 1) for n in clean]
    )
    corpus_pipeline.main([data_dir, f"{tmp_path}/sequences"])

    saved = []
    sequences = spark.read.parquet(f"{tmp_path}/sequences")
    for token_ids, doc_ids, offsets in rows(sequences, "ids", "doc_ids", "offsets"):
        segments = np.split(np.frombuffer(token_ids, ID_TYPE), offsets[1:])
        saved += zip(doc_ids, [segment.tolist() for segment in segments])
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    encoded = tokenizer.encode_batch(list(clean.values()), add_special_tokens=False)
    assert sorted(saved) == [
        (n, [*enc.ids, END_OF_DOCUMENT_ID]) for n, enc in enumerate(encoded)
    ]


def test_cli_rejects_existing_output_before_reading_input(spark, tmp_path):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([f"{tmp_path}/missing", str(tmp_path)])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, odd_corpus, name, stage
):
    docs = documents(spark, edge_case_rows())
    result = stage(spark, docs, odd_corpus)
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert set(rows(result, "doc_id")) <= set(rows(docs, "doc_id"))


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert rows(corpus_pipeline.run(spark, empty_corpus)) == []
