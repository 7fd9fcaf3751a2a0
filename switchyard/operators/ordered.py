"""Ordered per-key sequences that stay parallel when one key holds a large share of the rows.

Ledgers, folds and count windows need each device's rows in time order. A window over the
whole device would put a hot device (a third of all rows, say) into one task, so every helper
here sorts rows inside *slices*: (key, day of the event time) by default. What crosses a slice
edge (the neighbour row, a running total) comes from a summary with one row per slice, which
is small and ordered per key cheaply. The rows are shuffled once, on (key, slice), and the
windows, slice aggregates and the join back of the summary reuse that partitioning; the
summary itself reads the input a second time, narrowly and partially aggregated before its
small shuffle.

All helpers take ``order``: the columns that fix the order inside a key, ending in a unique
tie-breaker such as ``seq``. The first order column must be a timestamp; the slice is derived
from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


SLICE_UNITS = ("hour", "day", "week")
SLICE_SETTING = "switchyard.slice"


def slice_of(ts: Column, unit: str = "day") -> Column:
    """Slice of a row: the UTC ``hour``, ``day`` (default) or ``week`` of its event time."""
    if unit not in SLICE_UNITS:
        raise ValueError(f"slice unit must be one of {SLICE_UNITS}, not {unit!r}")
    return F.date_trunc(unit, ts)


def slice_unit(df: DataFrame) -> str:
    """The slice width set for the session (``switchyard.slice``), a day by default; finer
    slices spread a very dense device over more tasks."""
    return df.sparkSession.conf.get(SLICE_SETTING, "day")


def _with_slice(df: DataFrame, keys: Sequence[str], order: Sequence[str], slicer) -> DataFrame:
    """Rows with their slice column (kept if a helper already added it)."""
    if SLICE in df.columns:
        return df
    if slicer is not None:
        return df.withColumn(SLICE, slicer(F.col(order[0])))
    return df.withColumn(SLICE, slice_of(F.col(order[0]), slice_unit(df)))


def drop_copies(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                identity: Sequence[str], slicer=None) -> DataFrame:
    """Drop stored copies of a row: rows equal in ``identity`` (say ``seq``) that sit next to
    each other in ``order``. Copies share their event time, so they meet in one slice and no
    extra shuffle is needed. The slice column is kept for the helpers below."""
    df = _with_slice(df, keys, order, slicer)
    w = Window.partitionBy(*keys, SLICE).orderBy(*order)
    ident = F.struct(*identity)
    return (df.withColumn("_prev_ident", F.lag(ident).over(w))
            .where(F.col("_prev_ident").isNull() | (F.col("_prev_ident") != ident))
            .drop("_prev_ident"))


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               columns: Sequence[str], prev: bool = True, nxt: bool = True,
               slicer=None, edges_from: DataFrame | None = None) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each of ``columns``: the values of the previous
    and next row of the same key in ``order`` (null at the ends), plus the booleans
    ``is_first`` and ``is_last``.

    ``edges_from`` may give the rows before :func:`drop_copies`: copies do not change a
    slice's first and last row, and the slice summary then aggregates partially at the scan
    instead of shuffling the rows a second time."""
    df = _with_slice(df, keys, order, slicer)
    source = df if edges_from is None else _with_slice(edges_from, keys, order, slicer)
    part = [*keys, SLICE]
    w = Window.partitionBy(*part).orderBy(*order)
    row = F.struct(*columns)
    ordering = F.struct(*order)
    out = df
    if prev:
        out = out.withColumn("_p", F.lag(row).over(w))
    if nxt:
        out = out.withColumn("_n", F.lead(row).over(w))
    edges = (source.groupBy(*part)
             .agg(F.min_by(row, ordering).alias("_first"), F.max_by(row, ordering).alias("_last")))
    wk = Window.partitionBy(*keys).orderBy(SLICE)
    edges = edges.select(*part, F.lag("_last").over(wk).alias("_pl"),
                         F.lead("_first").over(wk).alias("_nf"))
    out = out.join(edges, part, "inner")
    if prev:
        out = out.withColumn("_p", F.coalesce("_p", "_pl")).withColumn(
            "is_first", F.col("_p").isNull())
        out = out.select("*", *[F.col("_p")[c].alias(f"prev_{c}") for c in columns])
    if nxt:
        out = out.withColumn("_n", F.coalesce("_n", "_nf")).withColumn(
            "is_last", F.col("_n").isNull())
        out = out.select("*", *[F.col("_n")[c].alias(f"next_{c}") for c in columns])
    return out.drop("_p", "_n", "_pl", "_nf")


_WITHIN = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "last": lambda c: F.last(c, ignorenulls=True),
}


Specs = Sequence[tuple[str, str, Column]]


def running_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], specs: Specs,
                   descending: bool = False, peers: bool = False) -> DataFrame:
    """The part of :func:`running` that a slice gives alone: ``df``, which has its slice column,
    with one more column ``_in_<name>`` for each spec."""
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys, SLICE).orderBy(*sort)
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers
         else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name, kind, col in specs:
        df = df.withColumn(f"_in_{name}", _WITHIN[kind](col).over(w))
    return df


def slice_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], specs: Specs,
                 descending: bool = False) -> DataFrame:
    """What a slice passes on to the following ones: one row per key and slice."""
    ordering = F.struct(*order)
    slice_aggs = []
    for name, kind, col in specs:
        if kind == "last":
            pick = F.max_by(col, F.when(col.isNotNull(), ordering)) if not descending else \
                F.min_by(col, F.when(col.isNotNull(), ordering))
            slice_aggs.append(pick.alias(f"_tot_{name}"))
        else:
            slice_aggs.append(_WITHIN[kind](col).alias(f"_tot_{name}"))
    return df.groupBy(*keys, SLICE).agg(*slice_aggs)


def running_across(rows: DataFrame, totals: DataFrame, keys: Sequence[str], specs: Specs,
                   descending: bool = False) -> DataFrame:
    """Whole running aggregates from the rows of :func:`running_within` and all :func:`slice_totals`."""
    slice_sort = F.col(SLICE).desc() if descending else F.col(SLICE).asc()
    wk = Window.partitionBy(*keys).orderBy(slice_sort).rowsBetween(Window.unboundedPreceding, -1)
    before = []
    for name, kind, _ in specs:
        tot = F.col(f"_tot_{name}")
        agg = {"sum": F.sum(tot), "count": F.sum(tot), "min": F.min(tot), "max": F.max(tot),
               "last": F.last(tot, ignorenulls=True)}[kind]
        before.append(agg.over(wk).alias(f"_bf_{name}"))
    out = rows.join(totals.select(*keys, SLICE, *before), [*keys, SLICE], "inner")
    for name, kind, _ in specs:
        within, prior = F.col(f"_in_{name}"), F.col(f"_bf_{name}")
        value = {
            "sum": F.coalesce(prior, F.lit(0)) + F.coalesce(within, F.lit(0)),
            "count": F.coalesce(prior, F.lit(0)) + within,
            "min": F.least(prior, within),
            "max": F.greatest(prior, within),
            "last": F.coalesce(within, prior),
        }[kind]
        out = out.withColumn(name, value).drop(f"_in_{name}", f"_bf_{name}")
    return out


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], specs: Specs,
            descending: bool = False, peers: bool = False, slicer=None) -> DataFrame:
    """Running aggregates per key in ``order``, from the key's first row to the current one.

    ``specs`` holds ``(name, kind, column)`` with kind ``sum``, ``count``, ``min``, ``max`` or
    ``last`` (the latest non-null value). With ``descending`` the run goes from the key's last
    row backwards, which gives suffix aggregates. With ``peers`` rows tied on the first order
    column are included, as in a RANGE frame; then ``order`` must hold that column only.
    """
    df = _with_slice(df, keys, order, slicer)
    return running_across(running_within(df, keys, order, specs, descending, peers),
                          slice_totals(df, keys, order, specs, descending), keys, specs, descending)
