"""Extreme months, three-phase statistics and top-k lists per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def extreme_months(monthly: DataFrame, keys: Sequence[str], measure: str,
                   month: str = "month", ties: Sequence[str] = ()) -> DataFrame:
    """``min_month`` and ``max_month``: the months of the smallest and largest ``measure`` per
    key; ties go to the earlier month, then to the smaller of ``ties``. Rows with a null
    measure take no part."""
    rows = monthly.where(F.col(measure).isNotNull())
    low = F.struct(F.col(measure), F.col(month), *[F.col(t) for t in ties])
    high = F.struct((-F.col(measure)).alias("_neg"), F.col(month), *[F.col(t) for t in ties])
    return rows.groupBy(*keys).agg(F.min_by(month, low).alias("min_month"),
                                   F.min_by(month, high).alias("max_month"))


def phase_max(*columns: str) -> Column:
    """Largest value of any of the phase columns (an aggregate)."""
    return F.greatest(*[F.max(c) for c in columns])


def phase_min(*columns: str) -> Column:
    return F.least(*[F.min(c) for c in columns])


def phase_mean(*columns: str) -> Column:
    """Mean of the per-column means (an aggregate)."""
    return sum(F.avg(c) for c in columns) / len(columns)


def top_k(df: DataFrame, keys: Sequence[str], measure: str, ident: str, k: int = 3,
          prefix: str = "top") -> DataFrame:
    """The ``k`` ids with the largest ``measure`` per group as columns ``top1..topk``, ties to
    the smaller id; unused places are ''. One row per group."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc(), F.col(ident).asc())
    ranked = df.where(F.col(measure).isNotNull()).withColumn("_rank", F.row_number().over(w))
    ranked = ranked.where(F.col("_rank") <= k)
    g = ranked.groupBy(*keys).agg(*[F.max(F.when(F.col("_rank") == i, F.col(ident)))
                                    .alias(f"{prefix}{i}") for i in range(1, k + 1)])
    return g.select(*keys, *[F.coalesce(F.col(f"{prefix}{i}"), F.lit("")).alias(f"{prefix}{i}")
                             for i in range(1, k + 1)])
