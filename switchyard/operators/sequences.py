"""Order-dependent operators over event sequences: count windows, heartbeat merge, segments
closed by a marker, newest-first lists, purchase paths and running counts.

Each one is a composition of running aggregates (:mod:`switchyard.operators.ordered`) and
grouped aggregates, so no key's history is ever sorted or collected inside a single task;
the only per-key collections are the output rows themselves (a segment, a list).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.operators.ordered import SLICE, Specs, drop_copies, running

# Rows generated per task when one key expands into many output rows.
EXPAND_CHUNK = 100_000


class OrderedRule(NamedTuple):
    """An operator over each key's rows in order: the rows it takes, the aggregates that run along
    them, and what it makes of the rows with these. Rows equal in ``identity`` are copies."""

    keys: Sequence[str]
    order: Sequence[str]
    identity: Sequence[str]
    takes: Column
    specs: Specs
    finish: Callable[[DataFrame], DataFrame]

    def apply(self, df: DataFrame) -> DataFrame:
        rows = drop_copies(df.where(self.takes), self.keys, self.order, self.identity)
        return self.finish(running(rows, self.keys, self.order, self.specs))


def count_window_rule(keys: Sequence[str], order: Sequence[str], size: int, value: Column,
                      identity: Sequence[str] = ("seq",)) -> OrderedRule:
    """The rule of :func:`count_windows`."""

    def finish(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("window_no", F.floor((F.col("_rn") - 1) / size).cast("long") + 1)
        first = F.min_by(F.struct(*order), F.struct(*order))
        g = rows.groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("_k"),
                                                 first.alias("_first"), value.alias("value"))
        return g.where(F.col("_k") == size).select(
            *keys, "window_no", *[F.col("_first")[c].alias(c) for c in order], "value")

    return OrderedRule(keys, order, identity, F.lit(True), [("_rn", "count", F.lit(1))], finish)


def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int,
                  value: Column, identity: Sequence[str] = ("seq",)) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` and aggregate every full window of
    ``size`` consecutive rows (rows 1..size, size+1..2*size, ...). ``value`` is an aggregate
    expression over the window's rows; incomplete last windows emit nothing. Returns keys,
    ``window_no`` (1-based), the first row's order columns and ``value``."""
    return count_window_rule(keys, order, size, value, identity).apply(df)


def liveness_rule(keys: Sequence[str] = ("device_id",), bits: tuple[str, str] = ("LifeBit1", "LifeBit2"),
                  order: Sequence[str] = ("event_time", "seq", "variable")) -> OrderedRule:
    """The rule of :func:`merge_liveness`."""
    specs = [(name, "last", F.when(F.col("variable") == bit, F.col("value"))) for name, bit in zip(("_b1", "_b2"), bits)]

    def finish(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("_b1").isNotNull() & F.col("_b2").isNotNull()).select(
            *keys, "event_time", "seq", F.col("_b1").bitwiseOR(F.col("_b2")).cast("int").alias("life_bit"))

    return OrderedRule(keys, order, ("seq", "variable"), F.col("variable").isin(*bits) & F.col("value").isNotNull(), specs, finish)


def merge_liveness(signals: DataFrame, keys: Sequence[str] = ("device_id",),
                   bits: tuple[str, str] = ("LifeBit1", "LifeBit2"),
                   order: Sequence[str] = ("event_time", "seq", "variable")) -> DataFrame:
    """For every heartbeat row, once the key has seen both bits, the bitwise OR of the
    latest value of each bit (this row included)."""
    return liveness_rule(keys, bits, order).apply(signals)


def _up_to_last_marker(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    last = rows.where("value = 1").groupBy(*keys).agg(F.max(F.struct(*order)).alias("_last_marker"))
    return rows.join(last, list(keys)).where(F.struct(*order) <= F.col("_last_marker")).drop("_last_marker")


def segment_rule(keys: Sequence[str] = ("device_id",),
                 order: Sequence[str] = ("event_time", "seq", "variable")) -> OrderedRule:
    """The rule of :func:`marker_segments`."""
    marker = F.col("value") == 1

    def finish(rows: DataFrame) -> DataFrame:
        rows = _up_to_last_marker(rows, keys, order).withColumn("_seg", F.col("_m") - marker.cast("int"))
        item = F.struct(*[F.col(c) for c in order], F.col("variable").alias("_name"))
        g = rows.groupBy(*keys, "_seg").agg(
            F.max_by(F.struct(F.col("seq").alias("seq"), F.col("event_time").alias("t")),
                     F.when(marker, F.struct(*order))).alias("_marker"),
            F.count_if(~marker).alias("n"),
            F.array_sort(F.collect_list(F.when(~marker, item))).alias("_items"))
        g = g.where(F.col("_marker").isNotNull() & (F.col("n") >= 1))
        return g.select(*keys, F.col("_marker.seq").alias("marker_seq"),
                        F.col("_marker.t").alias("marker_time"), F.col("n").cast("int").alias("n"),
                        F.array_join(F.transform("_items", lambda x: x["_name"]), " ").alias("items"))

    return OrderedRule(keys, order, ("seq", "variable"), F.col("value").isNotNull(), [("_m", "sum", marker.cast("int"))], finish)


def marker_segments(signals: DataFrame, keys: Sequence[str] = ("device_id",),
                    order: Sequence[str] = ("event_time", "seq", "variable")) -> DataFrame:
    """Segments of non-marker rows (value other than 1) closed by a marker (value 1): at each
    marker, ``n`` = the non-marker rows since the previous marker and ``items`` = their
    variable names in order, space-joined. Empty segments and the open tail emit nothing; rows
    after a key's last marker, all rows of a key without one, leave before anything is collected."""
    return segment_rule(keys, order).apply(signals)


def newest_first_lists(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       item: Column, identity: Sequence[str]) -> DataFrame:
    """Per key, every item newest first in ``order``. Items are collected and sorted per
    (key, day) slice in parallel; the key's row only concatenates the sorted slices."""
    rows = drop_copies(df, keys, order, identity)
    entry = F.struct(*[F.col(c) for c in order], item.alias("_item"))
    per_slice = rows.groupBy(*keys, SLICE).agg(
        F.reverse(F.array_sort(F.collect_list(entry))).alias("_entries"))
    per_slice = per_slice.select(*keys, SLICE,
                                 F.transform("_entries", lambda e: e["_item"]).alias("_items"))
    g = per_slice.groupBy(*keys).agg(
        F.reverse(F.array_sort(F.collect_list(F.struct(SLICE, "_items")))).alias("_s"))
    return g.select(*keys, F.flatten(F.transform("_s", lambda s: s["_items"])).alias("items"))


def expand_counts(counts: DataFrame, keys: Sequence[str], count: str, name: str = "n",
                  start: int = 1, partitions: int = 8) -> DataFrame:
    """One row per key and each number ``start..count``. A key with a huge count is cut into
    chunks that are spread over tasks before the rows are generated."""
    chunked = counts.where(F.col(count) >= start).select(
        *keys, F.col(count).alias("_c"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - start) / EXPAND_CHUNK).cast("long")))
        .alias("_chunk"))
    chunked = chunked.repartition(partitions, *keys, "_chunk")
    lo = F.col("_chunk") * EXPAND_CHUNK + start
    hi = F.least(F.col("_c"), lo + EXPAND_CHUNK - 1)
    return chunked.select(*keys, F.explode(F.sequence(lo, hi)).alias(name))


def purchase_paths(events: DataFrame, configs: DataFrame,
                   kinds: tuple[str, str, str, str] = ("VIEW_PRODUCT", "ADD_TO_CART",
                                                       "REMOVE_FROM_CART", "PURCHASE"),
                   default_past: int = 0, default_limit: int = 3,
                   max_past: int = 10) -> DataFrame:
    """Closed purchase paths per (user, channel) that are longer than the channel's limit.

    A PURCHASE closes a path: the events after the previous purchase up to it, events in
    the purchase's millisecond included. Each event is tagged with the time of the first
    purchase at or after it (a suffix minimum over the key's events), and paths are grouped
    by that tag. ``configs`` holds one row per channel (``channel, past_purchases,
    max_path_length``); channels without one use the defaults.
    """
    view, add, remove, purchase = kinds
    rows = events.where(F.col("event_type").isin(*kinds))
    keys = ["user_id", "channel"]
    is_purchase = F.col("event_type") == purchase
    rows = running(rows, keys, ["event_time"],
                   [("_close", "min", F.when(is_purchase, F.col("event_time")))],
                   descending=True, peers=True,
                   slicer=lambda ms: F.date_trunc("day", F.timestamp_millis(ms)))
    paths = rows.where(F.col("_close").isNotNull()).groupBy(
        *keys, F.col("_close").alias("purchase_time")).agg(
        F.count(F.lit(1)).cast("int").alias("path_length"),
        *[F.count_if(F.col("event_type") == k).cast("int").alias(n) for k, n in
          ((view, "view_count"), (add, "add_count"), (remove, "remove_count"),
           (purchase, "purchase_count"))])
    from switchyard.operators.dims import bounded_broadcast

    paths = paths.join(bounded_broadcast(configs.select("channel", "past_purchases",
                                                        "max_path_length")), "channel", "left")
    limit = F.coalesce(F.col("max_path_length"), F.lit(default_limit))
    past = F.coalesce(F.col("past_purchases"), F.lit(default_past))
    return paths.where((F.col("path_length") > limit) & (past < max_past)).select(
        "user_id", "channel", "purchase_time", "path_length", "view_count", "add_count",
        "remove_count", "purchase_count")


def list_entries(df: DataFrame, keys: Sequence[str], order: Sequence[str], item: Column) -> DataFrame:
    """Appendable list entries ``(keys, order..., item)``: each event appends one row, so a
    stream can write them as they come."""
    return df.select(*keys, *order, item.alias("item"))


def read_lists(entries: DataFrame, keys: Sequence[str], order: Sequence[str],
               cap: int | None = None) -> DataFrame:
    """Lists newest first per key from appended entries; with ``cap`` only the ``cap``
    newest items (the top-k per key is a window group limit, not a full sort)."""
    from pyspark.sql import Window

    rows = entries.dropDuplicates([*keys, *order])
    if cap is not None:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
        rows = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= cap)
    return newest_first_lists(rows, keys, order, F.col("item"), list(order))
