"""Small helpers shared by the column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a ``Column`` given either a column or its name, like Spark's built-in functions."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator so that a ``select`` evaluates it only once.

    Predicate pushdown inlines a projection's expressions into downstream filters, which would
    repeat an expensive parse. Filters are not pushed below a generator they depend on.
    """
    return F.explode(F.array(column))


def uniform_hash(seed: int, *columns: ColumnOrName) -> Column:
    """Hash the seed and columns to a deterministic, uniform value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        2**52
    )
