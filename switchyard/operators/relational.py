"""Generic relational operators: equi-joins with the text ``null`` fill, broadcast lookups,
first row per key, bag union and threshold filters.

Every join here is an equi-join with a bounded right side in mind (goods, configurations,
registers): the right side is broadcast after its size check. Outer joins that must keep
right rows without a match add them through an anti-join against the distinct keys of the
left side, a small aggregate, so the large left side is never shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.dims import bounded_broadcast
from switchyard.operators.latest import first_by

MISSING = "null"


def join_inner(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Matching pairs (null keys never match)."""
    return left.join(bounded_broadcast(right), on, "inner")


def join_left(left: DataFrame, right: DataFrame, on: str, fill: Sequence[str]) -> DataFrame:
    """Every left row; the ``fill`` columns of a missing right row become the text ``null``."""
    matched = F.col("_matched")
    out = left.join(bounded_broadcast(right.withColumn("_matched", F.lit(True))), on, "left")
    for c in fill:
        out = out.withColumn(c, F.when(matched.isNull(), F.lit(MISSING)).otherwise(F.col(c)))
    return out.drop("_matched")


def right_only(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Right rows whose key no left row has (left columns absent)."""
    keys = left.where(F.col(on).isNotNull()).select(on).distinct()
    return right.join(keys, on, "left_anti")


def _pad(df: DataFrame, like: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in like.schema.fields}
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c)
                       for c in like.columns])


def join_right(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Every right row with each matching left row; right rows without one get null left
    columns."""
    inner = join_inner(left, right, on)
    return inner.unionByName(_pad(right_only(left, right, on), inner))


def join_full(left: DataFrame, right: DataFrame, on: str, fill: Sequence[str]) -> DataFrame:
    """Left join plus the right rows without a match; the key comes from whichever side has
    it."""
    lj = join_left(left, right, on, fill)
    return lj.unionByName(_pad(right_only(left, right, on), lj))


def broadcast_lookup(facts: DataFrame, lookup: DataFrame, on: str, value: str,
                     name: str) -> DataFrame:
    """Facts with ``value`` of the lookup row of equal key as ``name`` (null when none); a
    key repeated in the lookup keeps one value, the smallest."""
    table = lookup.groupBy(on).agg(F.min(value).alias(name))
    return facts.join(bounded_broadcast(table), on, "left")


def distinct_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first in ``order`` (the survivor is defined, not arbitrary)."""
    return first_by(df, keys, order).select(*df.columns)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name, of tables or of streams."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filter_above(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Rows with ``column > limit`` (null fails); pushed into the scan."""
    return df.where(F.col(column) > F.lit(limit))


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Two aggregates of the same groups side by side; null keys are groups like any other."""
    named = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in keys]
    return left.join(named, same, "inner").drop(*[f"_right_{c}" for c in keys])
