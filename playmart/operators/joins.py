"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups whose estimated size is at or under this many bytes are shipped to every task.
LOOKUP_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes scaled by the projection); runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_bounded(lookup: DataFrame, max_bytes: int = LOOKUP_BROADCAST_BYTES) -> DataFrame:
    """Mark a lookup for broadcast only when its estimated size proves it small.

    Meant for lookups read from files (region codes, the catalogue), whose
    estimate comes from the file sizes. Larger inputs are returned
    unchanged, and adaptive execution then picks a shuffle join, or a
    broadcast from runtime statistics.
    """
    return F.broadcast(lookup) if estimated_bytes(lookup) <= max_bytes else lookup
