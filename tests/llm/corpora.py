"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.comparing import to_tuples

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row rank place number count digest size lines cut position site node bucket name blocks "
    "fingerprint draw sign words turn start weight _lane _band a.b"
).split()

_SYLLABLES = "an ble ed en er he in ing ly on ou re sh st th tion wh ö ré".split()


def generate_prose(rng, num_words):
    """Generate sentences of random pseudo-words."""
    parts = []
    for _ in range(num_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(
            [pseudo_word, pseudo_word, rng.choice(["the", "of", "and", "to", "is"])]
        )
        word = word.capitalize() if not parts or parts[-1].endswith(".") else word
        parts.append(word + rng.choices(["", ",", "."], [12, 1, 2])[0])
    return " ".join(parts)


def edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicate rows and ids, and a very long text."""
    return [
        (-(2**63), None),
        (2**63 - 1, ""),
        (-5, " \t\n\x0b\x0c\r"),
        (-6, "one"),
        (-7, "ONE"),
        (-8, "Émile İ ß \u212a 😀 \x00 漢字"),
        (-9, "émile İ ß \u212a 😀 \x00 漢字"),
        (None, "a text without an id"),
        (None, "one"),
        (None, None),
        (-10, "a row that is there twice"),
        (-10, "a row that is there twice"),
        (-10, "another text under the same id"),
        (-11, generate_prose(random.Random(0), 60_000)),
    ]


def document_table(records):
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    row_dicts = [dict(zip(("doc_id", "text", "source"), record)) for record in records]
    return pa.Table.from_pylist(row_dicts, DOCUMENTS_SCHEMA)


def documents(spark, records):
    """Return :func:`document_table` as a multi-partition DataFrame with ``CONFLICTING_COLUMNS`` added."""
    df = spark.createDataFrame(document_table(records)).repartition(3)
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def write_corpus(data_dir, records, labels=()):
    """Write documents and ``(doc_id, quality)`` labels to ``data_dir`` and return its path."""
    pq.write_table(document_table(records), data_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    label_rows = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(label_rows, schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_stored_rows(data_dir, name, *columns):
    """Read the given columns of a Parquet table in ``data_dir`` as tuples."""
    return to_tuples(pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns)))


def sql_result(data_dir, statement):
    """Run a DuckDB statement against the documents in ``data_dir`` and return its rows as tuples."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return to_tuples(connection.sql(statement).to_arrow_table())


def expected_component_ids(ids, adjacency):
    """Return the minimum non-null id in each row's connected component, given an adjacency matrix."""
    component_ids = {}
    for start_row in range(len(ids)):
        if start_row not in component_ids:
            component, frontier = {start_row}, [start_row]
            while frontier:
                unvisited = (
                    set(adjacency[frontier.pop()].nonzero()[0].tolist()) - component
                )
                component |= unvisited
                frontier += unvisited
            min_id = min(
                (ids[row] for row in component if ids[row] is not None), default=None
            )
            component_ids |= dict.fromkeys(component, min_id)
    return [component_ids[row] for row in range(len(ids))]


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
