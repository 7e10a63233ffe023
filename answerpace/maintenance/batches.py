"""Split a backlog of changes into batches by arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The latest change takes precedence; timestamp ties are broken by the highest change id.
CHANGE_ORDER = ("changed_at", "change_id")


def split_by_arrival_time(changes: DataFrame, num_batches: int = 3) -> list[DataFrame]:
    """Split all changes into consecutive, equal-length ``received_at`` intervals."""
    received_micros = F.unix_micros("received_at")
    min_micros, max_micros = changes.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return []
    interval = (max_micros - min_micros) // num_batches + 1
    return [
        changes.filter(
            F.col("received_at").between(
                F.timestamp_micros(F.lit(start)),
                F.timestamp_micros(F.lit(start + interval - 1)),
            )
        )
        for start in range(min_micros, max_micros + 1, interval)
    ]
