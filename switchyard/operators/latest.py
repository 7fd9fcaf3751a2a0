"""Latest row per key and first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order``; a late row never wins over a
    newer one. ``max_by`` aggregates partially before the shuffle, so a hot key costs one
    row per task, not its whole history."""
    columns = list(columns or [c for c in df.columns if c not in keys])
    row = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(*keys).agg(F.max_by(row, F.struct(*order)).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in columns]))


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    columns = list(columns or [c for c in df.columns if c not in keys])
    row = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(*keys).agg(F.min_by(row, F.struct(*order)).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in columns]))
