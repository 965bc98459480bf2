"""Joining small dimension tables, broadcast only behind a size check.

The check reads the optimizer's size estimate of the (pruned, filtered)
dimension plan, which for a file scan is derived from the files' sizes, so it
costs no Spark job. Dimensions over the bound are left to the planner
(statistics-based broadcast, shuffled hash or sort-merge join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of an explicitly broadcast dimension.
BROADCAST_MAX_BYTES = 10 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` is estimated at no more than ``max_bytes``."""
    return estimated_bytes(df) <= max_bytes


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is within ``max_bytes``, else ``df`` as is."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
