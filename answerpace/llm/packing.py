"""Pack tokenised documents into training sequences, splitting only those that exceed capacity.

Spark computes a histogram of piece lengths, from which one packing plan is built for the whole
corpus. Each piece is then joined to the plan on its length and its row number within that length.
"""

from array import array
from collections import Counter
from collections.abc import Callable
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from answerpace.llm.batches import map_texts, split_bytes
from answerpace.llm.packing_plan import Pattern, plan_sequences
from answerpace.llm.tables import unwrap_rows, with_row_number, wrap_rows
from answerpace.llm.word_cache import ID_TYPE, SLICE_BYTES, WordCache
from answerpace.workspace import materialize

CAPACITY = 4096

_RUN_COLUMNS = (
    "of_length",
    "first_number",
    "end_number",
    "pieces",
    "first_sequence",
    "run_offset",
)
_WORDS_PER_BATCH = 256

# Covers each kind of word boundary, to check that per-word and full-text tokenisation match.
_TOKENIZER_PROBE_TEXT = "One of the U.S. states,\nNew York , isn't  far.\n\nSee a.b,c 1.5 (so) . . .\n ok..."


def token_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing
    only the EOS token. Rows are processed independently, even with null or duplicate ids.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is read once and broadcast.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        _text_encoder(Tokenizer.from_file(tokenizer_path))
    )
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
    stride = capacity * ID_TYPE.itemsize

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded = (ids + eos_bytes for ids in encoder_bc.value(texts).to_pylist())
        pieces = [
            [ids[i : i + stride] for i in range(0, len(ids), stride)] for ids in encoded
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = map_texts("text", encode_and_split, "array<binary>", SLICE_BYTES)
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a token ``offset``, both zero-based with no gaps.

    Requires ``doc_id``, ``piece`` and ``length``; other columns pass through unchanged. Duplicate
    rows are assigned separate positions. Empty input produces empty output.
    """
    wrapped = wrap_rows(
        materialize(pieces, "pieces"), length=F.coalesce("length", F.lit(0))
    )
    length_counts = dict(
        wrapped.groupBy("length").count().limit(capacity + 1).collect()
    )
    runs = _build_run_table(
        pieces.sparkSession, plan_sequences(length_counts, capacity)
    )

    row_number = F.col("number")
    length = F.col("length")
    in_run = (row_number >= F.col("first_number")) & (row_number < F.col("end_number"))
    assigned = (
        with_row_number(wrapped, "length", ["row.doc_id", "row.piece"])
        .join(F.broadcast(runs), (length == F.col("of_length")) & in_run)
        .withColumn("turn", row_number - F.col("first_number"))
    )
    return unwrap_rows(
        assigned,
        sequence_id=F.col("first_sequence") + F.expr("turn div pieces"),
        offset=F.col("run_offset") + F.col("turn") % F.col("pieces") * length,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, with the pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _text_encoder(model: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder, using the much faster word cache if the tokenizer is compatible."""
    model.no_truncation()
    model.no_padding()
    encode_full = partial(_encode_texts, model)
    encode_cached = WordCache(partial(_encode_words, model)).encode
    token_probes = [
        f"a {token.content} b" for token in model.get_added_tokens_decoder().values()
    ]
    probes = pa.array([_TOKENIZER_PROBE_TEXT, *token_probes], pa.binary())
    return (
        encode_cached if encode_cached(probes) == encode_full(probes) else encode_full
    )


def _encode_texts(model: Tokenizer, texts: pa.Array) -> pa.Array:
    decoded = (text.decode(errors="replace") for text in texts.to_pylist())
    encodings = (model.encode(text, add_special_tokens=False) for text in decoded)
    return pa.array(
        [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings], pa.binary()
    )


def _encode_words(model: Tokenizer, words: list[str]) -> pa.Array:
    ids, counts = array("I"), [0]
    for batch in batched(words, _WORDS_PER_BATCH):
        encoding = model.encode(batch, is_pretokenized=True, add_special_tokens=False)
        ids.extend(encoding.ids)
        counts += np.bincount(
            np.array(encoding.word_ids, int), minlength=len(batch)
        ).tolist()
    return split_bytes(np.array(ids, ID_TYPE), np.cumsum(counts) * ID_TYPE.itemsize)


def _build_run_table(spark: SparkSession, plan: list[Pattern]) -> DataFrame:
    """Build a lookup table from each run's length and row number range to sequence positions."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for runs, num_sequences in plan:
        offset = 0
        for length, num_pieces in runs:
            first_row = assigned_counts[length]
            assigned_counts[length] += num_pieces * num_sequences
            rows.append(
                (
                    length,
                    first_row,
                    assigned_counts[length],
                    num_pieces,
                    sequence_id,
                    offset,
                )
            )
            offset += num_pieces * length
        sequence_id += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_RUN_COLUMNS, columns))))
