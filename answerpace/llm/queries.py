"""Predefined queries over a directory's ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.columns import evaluate_once
from answerpace.llm import (
    boilerplate,
    exact_copies,
    packing,
    quality,
    sharding,
    simhash,
)
from answerpace.llm.bpe import BytePairCodec
from answerpace.llm.embeddings import similar_vectors
from answerpace.llm.licenses import find_licenses
from answerpace.llm.randomness import labelled_samples, train_randomness_model
from answerpace.llm.secret_scan import PATTERN_KINDS, secret_spans
from answerpace.llm.word_cache import ID_TYPE, tokenizer_path
from answerpace.sources.files import table_path
from answerpace.workspace import materialize

SHARDS = 16
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Equivalent DuckDB SQL for two of the queries.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM folded
"""

BOILERPLATE_FREE_TEXTS_SQL = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, source,
           coalesce(string_split(text, chr(10)), [NULL]) AS lines
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT number, doc_id, source, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS position
          FROM numbered)
), shared AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (shared.bare IS NULL),
                CASE WHEN count(line) > 0 THEN '' END) AS text,
       count(shared.bare)::INTEGER AS lines_removed
FROM lines LEFT JOIN shared ON lines.bare = shared.bare
GROUP BY number, doc_id
"""


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    components = simhash.near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    model = quality_model(spark, data_dir)
    scored = quality.classify_quality(read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document's text."""
    cleaned = boilerplate.remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "lines_removed")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's case-insensitive duplicate group size and the id to keep."""
    groups = exact_copies.exact_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        sharding.text_digest().alias("digest"),
    )
    manifest = materialize(manifest, "manifest")
    return sharding.assign_shards(
        manifest, SHARDS, F.col("digest"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every licence text or notice in the documents, with its span and match coverage."""
    return find_licenses(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the regex matches."""
    docs = read_documents(spark, data_dir)
    model = train_randomness_model(labelled_samples(docs))
    findings = docs.select(
        "doc_id", evaluate_once(secret_spans("text", model)).alias("found")
    )
    return findings.select(
        "doc_id",
        *[
            F.size(_filter_spans_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(_listed(_filter_spans_by_kind(PATTERN_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count, cluster and keep flag at a 0.9 cosine threshold."""
    return similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return sequence_manifest(read_documents(spark, data_dir))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    round_trips = read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_trips.select(
        "doc_id",
        (F.octet_length("trip.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit a quality model on the labels in ``data_dir``, holding out a quarter for evaluation."""
    train_labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~_is_held_out()
    )
    return quality.fit_quality_model(read_documents(spark, data_dir), train_labels)


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise ``docs`` and split the token ids into pieces that each fit in a sequence."""
    return packing.token_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


def sequence_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with token ids replaced by a CRC32 checksum."""
    pieces = document_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(pieces.drop("ids"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _filter_spans_by_kind(kinds: list[str]) -> Column:
    return F.filter("found", lambda span: span["kind"].isin(kinds))


def _listed(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
