"""Joining large facts to small dimension tables.

A dimension is broadcast only after its row count has been checked against a bound; above
the bound the join is left to a shuffle join (and to adaptive execution, which may still
broadcast at run time when the measured size allows it). Every use checks again, as a table may
have grown since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is hinted for broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` with a broadcast hint if it holds at most ``limit`` rows, else unchanged."""
    small = dim.limit(limit + 1).count() <= limit
    return F.broadcast(dim) if small else dim
