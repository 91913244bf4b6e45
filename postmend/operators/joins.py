"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size broadcast to every executor by the explicit hint.
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def estimated_size(df: DataFrame) -> int:
    """Catalyst's estimate of ``df``'s size in bytes, computed without running a job.

    Without cost-based statistics the estimate of a filtered or aggregated
    scan is the size of what is scanned, so it is an upper bound.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is at most ``max_bytes``.

    Beyond the bound no hint is given, so the planner keeps a shuffle join
    (which adaptive execution may still turn into a broadcast once the real
    size is known).
    """
    if estimated_size(df) <= max_bytes:
        return F.broadcast(df)
    return df
