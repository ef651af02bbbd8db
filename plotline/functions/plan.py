"""Join planning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side that is hinted for broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimized plan (no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the side's estimated size is under the limit;
    otherwise leave the join strategy to Spark (a shuffle join)."""
    return F.broadcast(df) if estimated_bytes(df) <= limit_bytes else df
