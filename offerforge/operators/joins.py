"""Joins against small dimensions, broadcast only under a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped whole to every task; larger ones use a shuffle join that
# adaptive execution splits when a key is skewed.
MAX_BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count, checked on the cluster, is within
    ``max_rows``; otherwise unchanged."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
