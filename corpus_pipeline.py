"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` columns. Intermediate results are materialized to the
cluster's shared storage, so losing an executor only recomputes the current stage. See each stage's
operator for how it handles null and duplicate ids, duplicate rows and extra columns.

``python corpus_pipeline.py DATA_DIR OUTPUT`` writes the final sequences with their token ids.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.llm.boilerplate import remove_boilerplate
from answerpace.llm.packing import assemble_sequences, pack_pieces
from answerpace.llm.quality import drop_low_quality
from answerpace.llm.queries import (
    document_pieces,
    quality_model,
    read_documents,
    sequence_manifest,
)
from answerpace.llm.randomness import labelled_samples, train_randomness_model
from answerpace.llm.secret_scan import redact_secrets
from answerpace.llm.simhash import drop_near_duplicates
from answerpace.session import build_session
from answerpace.workspace import materialize_and_clean_up, path_exists, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the ``sf_dir`` labels. Null text scores as empty."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources. Rows are kept even if their text becomes empty."""
    return _with_char_count(remove_boilerplate(docs, count_as=None))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. All rows are kept, and null texts remain null."""
    return _with_char_count(
        redact_secrets(docs, train_randomness_model(labelled_samples(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document piece to a sequence. An empty or null text yields one token."""
    return sequence_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty corpus yields no rows."""
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequences planned by :func:`run`, with token ids and document boundaries."""
    cleaned_df = _apply_stages(STAGES[:-1], spark, sf_dir)
    return assemble_sequences(pack_pieces(document_pieces(cleaned_df)))


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus and save it as packed training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        "answerpace corpus pipeline"
    )
    if path_exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    training_sequences(spark, args.data_dir).write.parquet(args.output)


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in stages:
        previous_docs = docs
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
