"""Health scores, alarm profiles and grade counts over signal rows.

Signal rows carry ``variable``, ``value`` (1 raised, 0 cleared) and ``level`` (catalogue level,
null when uncatalogued). Penalties and floors come from :mod:`switchyard.functions.catalogue`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.catalogue import FLOOR, PENALTY, floor_of


def health_score(signals: DataFrame, keys: Sequence[str], name: str = "score") -> DataFrame:
    """Score per key over raised catalogued signals:
    ``max(100 - sum of the penalties of the distinct levels seen, floor of the worst level)``.
    How often a level fires does not matter, and a key without raised alarms has no row.
    Aggregates are idempotent, so stored copies of a row change nothing."""
    raised = signals.where((F.col("value") == 1) & F.col("level").isNotNull())
    g = raised.groupBy(*keys).agg(
        *[F.max(F.when(F.col("level") == lv, 1).otherwise(0)).alias(f"_h{lv}") for lv in (1, 2, 3)],
        F.min("level").alias("_worst"))
    raw = F.lit(100) - sum(F.col(f"_h{lv}") * PENALTY[lv] for lv in (1, 2, 3))
    return g.select(*keys, F.greatest(raw, floor_of(F.col("_worst"))).cast("int").alias(name))


def alarm_profile(signals: DataFrame, keys: Sequence[str], top_count: bool = False) -> DataFrame:
    """Per key over raised rows (value 1): row counts per level ``n1..n3``, their ``total``,
    shares (0 when the total is 0) and ``top_variable``, the most frequent raised variable,
    catalogued or not, ties to the smallest name; ``top_n`` its count when asked.
    Rows must already be free of stored copies."""
    raised = signals.where(F.col("value") == 1)
    per_var = raised.groupBy(*keys, "variable").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("level") == lv).alias(f"_c{lv}") for lv in (1, 2, 3)])
    g = per_var.groupBy(*keys).agg(
        *[F.sum(f"_c{lv}").alias(f"n{lv}") for lv in (1, 2, 3)],
        F.min_by("variable", F.struct(-F.col("_n"), F.col("variable"))).alias("top_variable"),
        F.max("_n").alias("top_n"))
    total = F.col("n1") + F.col("n2") + F.col("n3")
    g = g.withColumn("total", total)
    shares = [F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col(f"n{lv}") / F.col("total"))
              .alias(f"share{lv}") for lv in (1, 2, 3)]
    out = g.select(*keys, "n1", "n2", "n3", "total", *shares, "top_variable",
                   *(["top_n"] if top_count else []))
    return out


def grade_counts(df: DataFrame, keys: Sequence[str], grade: Column) -> DataFrame:
    """Rows per grade (``excellent``, ``good``, ``poor``) per key, as three columns."""
    g = df.withColumn("_grade", grade)
    return g.groupBy(*keys).agg(*[F.count_if(F.col("_grade") == name).alias(name)
                                  for name in ("excellent", "good", "poor")])


def health_grade(score: Column) -> Column:
    """Grade of a score: over 80 excellent, over 60 good, else poor."""
    return F.when(score > 80, "excellent").when(score > 60, "good").otherwise("poor")


def live_health_score(signals: DataFrame, keys: Sequence[str], order: Sequence[str],
                      identity: Sequence[str] = ("seq", "variable")) -> DataFrame:
    """Fold each key's signals, in ``order``, into a live score and worst level.

    The first raise sets ``worst = level`` and ``score = 100 - penalty(level)``; rows before
    it are ignored. Every later row takes ``h = min(worst, level)``, subtracts ``penalty(h)``
    for a raise or adds it for a clear, floors the score at ``floor(h)`` and sets
    ``worst = h``. There is no cap at 100.

    Runs over (key, day) slices, so a hot key is spread over its days. A step is
    ``s -> max(s + d, f)``; a run of steps composes to ``s -> D + max(s, M)`` with ``D`` the
    sum of the signed penalties and ``M`` the largest ``floor - running sum``. ``h`` depends
    only on the worst level coming into a slice, which a small per-slice summary (aggregated
    at the scan) gives before the rows are sorted; each slice then computes its ``(D, M)``
    with window functions, and the per-slice table is composed in slice order per key. Rows
    need non-null ``level`` and ``value``; returns the final state per key with the
    variable, value and time of its last row.
    """
    from switchyard.operators.ordered import SLICE, drop_copies, slice_of, slice_unit

    rows = signals.where(F.col("level").isNotNull() & F.col("value").isNotNull())
    rows = rows.withColumn(SLICE, slice_of(F.col(order[0]), slice_unit(rows)))
    part = [*keys, SLICE]
    entry = _slice_entry(rows, keys, order)
    rows = drop_copies(rows, keys, order, identity).join(entry, part, "inner")
    ordered = Window.partitionBy(*part).orderBy(*order)
    w = ordered.rowsBetween(Window.unboundedPreceding, 0)
    level, raised = F.col("level"), F.col("value") == 1
    rows = rows.withColumn("_c", F.sum(raised.cast("int")).over(w))
    started = ~F.col("_is_first") | (F.col("_c") >= 1)
    k0 = (F.col("_is_first") & raised & (F.col("_c") == 1)
          & (F.coalesce(F.lag("_c").over(ordered), F.lit(0)) == 0))
    rows = (rows.withColumn("_m", F.min(F.when(started, level)).over(w))
            .withColumn("_counted", started & ~k0))
    h = F.least(F.col("_w_in"), F.col("_m"))
    rows = rows.withColumn("_h", h).withColumn(
        "_d", F.when(F.col("_counted"), F.when(raised, -_penalty(F.col("_h")))
                     .otherwise(_penalty(F.col("_h")))).otherwise(F.lit(0)))
    rows = rows.withColumn("_p", F.sum("_d").over(w))
    last = F.struct(F.col("variable").alias("variable"), F.col("value").alias("value"),
                    F.col(order[0]).alias("event_time"))
    per_slice = rows.groupBy(*part).agg(
        F.sum("_d").alias("D"),
        F.max(F.when(F.col("_counted"), _floor(F.col("_h")) - F.col("_p"))).alias("M"),
        F.max_by(last, F.struct(*order)).alias("last"),
        *[F.max(c).alias(c) for c in ("_is_first", "_l0", "_w_first", "_min_level")])
    return _compose_slices(per_slice, keys)


def _slice_entry(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per (key, slice) from the first slice with a raise on: whether it is that first
    slice, the first raise's level there, the worst level the fold brings into later slices
    and the slice's lowest level. Copies change none of these, so the aggregate runs before
    any de-duplication, partially at the scan."""
    from switchyard.operators.ordered import SLICE

    part = [*keys, SLICE]
    ordering = F.struct(*order)
    raised = F.col("value") == 1
    s = rows.groupBy(*part).agg(
        F.max(raised.cast("int")).alias("_has_raise"),
        F.min(F.when(raised, ordering)).alias("_o0"),
        F.min_by(F.col("level"), F.when(raised, ordering)).alias("_l0"),
        F.min("level").alias("_min_level"),
        *[F.max(F.when(F.col("level") == lv, ordering)).alias(f"_last{lv}") for lv in (1, 2, 3)])
    wk = Window.partitionBy(*keys)
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_first", F.min(F.when(F.col("_has_raise") == 1, F.col(SLICE))).over(wk))
    s = s.where(F.col(SLICE) >= F.col("_first")).withColumn("_is_first", F.col(SLICE) == F.col("_first"))
    # worst level at the end of the first slice: the lowest level seen from its first raise on
    first_out = (F.when(F.col("_last1") >= F.col("_o0"), 1).when(F.col("_last2") >= F.col("_o0"), 2)
                 .otherwise(3))
    s = s.withColumn("_w_first", F.max(F.when(F.col("_is_first"), first_out)).over(wk))
    w_in = F.least(F.col("_w_first"),
                   F.min(F.when(~F.col("_is_first"), F.col("_min_level"))).over(before))
    s = s.withColumn("_w_in", F.when(~F.col("_is_first"), w_in))
    return s.select(*part, "_is_first", "_l0", "_w_in", "_w_first", "_min_level")


def _penalty(h: Column) -> Column:
    return F.when(h == 1, PENALTY[1]).when(h == 2, PENALTY[2]).otherwise(PENALTY[3])


def _floor(h: Column) -> Column:
    return F.when(h == 1, FLOOR[1]).when(h == 2, FLOOR[2]).otherwise(FLOOR[3])


def _compose_slices(per_slice: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compose per-slice score transforms in slice order per key (one row per key-day)."""
    from switchyard.operators.ordered import SLICE

    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_is_first")
    s = per_slice.withColumn("_D", F.when(first, F.lit(0)).otherwise(F.col("D"))).withColumn(
        "_M", F.when(~first, F.col("M")))
    s = s.withColumn("_Dbefore", F.coalesce(F.sum("_D").over(before), F.lit(0)))
    start_score = F.col("D") + F.greatest(100 - _penalty(F.col("_l0")), F.col("M"))
    g = s.groupBy(*keys).agg(
        F.sum("_D").alias("_total"), F.max(F.col("_M") - F.col("_Dbefore")).alias("_best"),
        F.max(F.when(first, start_score)).alias("_sf"), F.max("_w_first").alias("_wf"),
        F.min(F.when(~first, F.col("_min_level"))).alias("_later_min"),
        F.max_by("last", F.col(SLICE)).alias("last"))
    return g.select(*keys, (F.col("_total") + F.greatest("_sf", "_best")).cast("int").alias("score"),
                    F.least("_wf", "_later_min").cast("int").alias("worst_level"),
                    F.col("last.variable").alias("variable"), F.col("last.value").alias("value"),
                    F.col("last.event_time").alias("event_time"))


def score_slices(signals: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """What the rows of each key and slice do to a live score, whatever came before them.

    ``signals`` has its slice column, non-null levels and values, and no copies. ``after`` holds
    the score's change ``s -> D + max(s, M)`` for each worst level 1 to 3 that may come in, and
    ``alone`` that of a slice with the key's first raise. :func:`live_scores_of` joins slices, so
    a slice that changes is the only one to work out anew."""
    from switchyard.operators.ordered import SLICE

    w = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    level, raised, ordering = F.col("level"), F.col("value") == 1, F.struct(*order)
    rows = signals.withColumn("_c", F.sum(raised.cast("int")).over(w))
    started = F.col("_c") >= 1
    worst = {"alone": F.min(F.when(started, level)).over(w)}
    worst |= {f"after{n}": F.least(F.lit(n), F.min(level).over(w)) for n in (1, 2, 3)}
    rows = rows.select("*", *[h.alias(f"_h_{n}") for n, h in worst.items()])
    # the first raise sets the score, so it is no step of a slice that has it
    counts = {n: started & ~(raised & (F.col("_c") == 1)) if n == "alone" else F.lit(True) for n in worst}
    rows = rows.select("*", *[
        F.when(counts[n], F.when(raised, -_penalty(F.col(f"_h_{n}"))).otherwise(_penalty(F.col(f"_h_{n}"))))
        .otherwise(0).alias(f"_d_{n}") for n in worst])
    rows = rows.select("*", *[F.sum(f"_d_{n}").over(w).alias(f"_p_{n}") for n in worst])
    last = F.struct(F.col("variable").alias("variable"), F.col("value").alias("value"),
                    F.col(order[0]).alias("event_time"))
    return rows.groupBy(*keys, SLICE).agg(
        *[F.struct(F.sum(f"_d_{n}").alias("D"), F.max(F.when(counts[n], _floor(F.col(f"_h_{n}")) - F.col(f"_p_{n}")))
                   .alias("M")).alias(n) for n in worst],
        F.max_by(last, ordering).alias("last"), F.max(raised.cast("int")).alias("_has_raise"),
        F.min_by(level, F.when(raised, ordering)).alias("_l0"), F.min("_h_alone").alias("_worst"),
        F.min("level").alias("_min_level"))


def live_scores_of(slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The result of :func:`live_health_score` from all :func:`score_slices`."""
    from switchyard.operators.ordered import SLICE

    wk = Window.partitionBy(*keys)
    s = slices.withColumn("_first", F.min(F.when(F.col("_has_raise") == 1, F.col(SLICE))).over(wk))
    s = s.where(F.col(SLICE) >= F.col("_first")).withColumn("_is_first", F.col(SLICE) == F.col("_first"))
    s = s.withColumn("_w_first", F.max(F.when(F.col("_is_first"), F.col("_worst"))).over(wk))
    before = wk.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_w_in", F.least("_w_first", F.min(F.when(~F.col("_is_first"), F.col("_min_level"))).over(before)))
    step = F.when(F.col("_is_first"), F.col("alone")).when(F.col("_w_in") == 1, F.col("after1")).when(
        F.col("_w_in") == 2, F.col("after2")).otherwise(F.col("after3"))
    return _compose_slices(s.withColumn("_step", step).select("*", "_step.D", "_step.M"), keys)
