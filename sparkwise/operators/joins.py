"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (in rows) shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only after proving it has at most ``limit`` rows.

    The count stops early: it only asks whether ``limit + 1`` rows exist. A
    larger table is returned unmarked, so the join falls back to a shuffle.
    """
    n = dim.limit(limit + 1).count()
    return F.broadcast(dim) if n <= limit else dim
