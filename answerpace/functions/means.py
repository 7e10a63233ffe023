"""Means represented as an exact sum and a count, so results are independent of merge order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerpace.functions.columns import ColumnOrName, as_column
from answerpace.functions.times import SECONDS_PER_MINUTE

# Summing billions of multi-day delays in milliseconds would overflow 64 bits.
TOTAL_TYPE = "decimal(38,0)"


def weighted_total(value: ColumnOrName, weight: ColumnOrName = "weight") -> Column:
    """Aggregate function: return the exact weighted sum of an integer ``value`` column."""
    return F.sum(as_column(value).cast(TOTAL_TYPE) * as_column(weight))


def weighted_count(condition: Column, weight: ColumnOrName = "weight") -> Column:
    """Aggregate function: return the total weight of the rows that match ``condition``."""
    return F.sum(F.when(condition, as_column(weight)).otherwise(0))


def mean_minutes(
    total: ColumnOrName, count: ColumnOrName, units_per_minute: int = SECONDS_PER_MINUTE
) -> Column:
    """Return the mean delay in minutes using a single division, or null if ``count`` is zero."""
    return F.try_divide(
        as_column(total).cast("double"), as_column(count) * float(units_per_minute)
    )


def exact_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return a sort key for ``total / count`` as a struct of ``whole`` and ``fraction`` parts.

    A single double can round two large, nearly equal means to the same value, causing a false
    tie. This key keeps all 53 bits of precision for the fraction.
    """
    total, count = as_column(total), as_column(count)
    return F.struct(
        F.call_function("div", total, count).alias("whole"),
        ((total % count).cast("double") / count).alias("fraction"),
    )
