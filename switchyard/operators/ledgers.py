"""Run-time and fault ledgers built from ordered readings and signals.

Every ledger orders a device's rows by ``(event_time, seq)`` through
:mod:`switchyard.operators.ordered`, so a device with a huge history is still spread over
many tasks, and stored copies of a row (same ``seq``) are dropped on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.periods import month_label, month_sequence
from switchyard.operators.ordered import drop_copies, neighbours

ORDER = ("event_time", "seq")
# Ledger months seeded for every transformer and LV device.
FIRST_MONTH, LAST_MONTH = "2023-01", "2025-06"
MINUTES_PER_DAY = 1440


def mean_current(a: Column, b: Column, c: Column) -> Column:
    return (a + b + c) / 3


def _whole_minutes(start: Column, end: Column) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 60_000_000).cast("long")


def _fractional(start: Column, end: Column, unit_micros: float) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(unit_micros)


def _run_rows(readings: DataFrame, scope: Column) -> DataFrame:
    """Rows of a run ledger: mean current ``m`` and ``running`` per row, with the whole
    minutes to the next row of the same device and scope (month or year)."""
    rows = (readings.select("device_id", "event_time", "seq",
                            mean_current(F.col("a_phase_current"), F.col("b_phase_current"),
                                         F.col("c_phase_current")).alias("m"))
            .where(F.col("m").isNotNull())
            .withColumn("_scope", scope))
    keys = ["device_id", "_scope"]
    unique = drop_copies(rows, keys, ORDER, ["seq"])
    rows = neighbours(unique, keys, ORDER, ["event_time"], edges_from=rows)
    running = F.when(F.col("is_first"), F.col("m") > 1).otherwise(F.col("m") >= 1)
    return (rows.withColumn("running", running)
            .withColumn("gap", F.when(F.col("next_event_time").isNotNull(),
                                      _whole_minutes(F.col("event_time"),
                                                     F.col("next_event_time")))))


def run_ledger_month(readings: DataFrame) -> DataFrame:
    """Monthly run and down minutes per device from MV readings.

    A row runs when its mean phase current is at least 1 A (more than 1 A for the month's
    first row). Each gap to the next row of the month, in whole minutes, goes to the earlier
    row's state. ``status`` is the last row's state (0 running, 1 down)."""
    rows = _run_rows(readings, month_label(F.col("event_time")))
    state = F.when(F.col("running"), 0).otherwise(1)
    return (rows.groupBy("device_id", F.col("_scope").alias("period"))
            .agg(F.coalesce(F.sum(F.when(F.col("running"), F.col("gap"))), F.lit(0)).alias("run_min"),
                 F.coalesce(F.sum(F.when(~F.col("running"), F.col("gap"))), F.lit(0)).alias("down_min"),
                 F.max_by(state, F.struct(*ORDER)).alias("status"),
                 F.max("event_time").alias("last_time"))
            .select("device_id", "period", F.col("run_min").cast("long"),
                    F.col("down_min").cast("long"), F.col("status").cast("int"), "last_time"))


def run_ledger_quarters(readings: DataFrame) -> DataFrame:
    """Run and down minutes per device, year and calendar quarter.

    As :func:`run_ledger_month` but the ledger restarts each year (the year's first row needs
    more than 1 A) and a gap counts in the quarter of its earlier row. One row per device,
    year and quarter holding rows: ``device_id, year, quarter, run_min, down_min``."""
    rows = _run_rows(readings, F.year("event_time"))
    return (rows.groupBy("device_id", F.col("_scope").alias("year"),
                         F.quarter("event_time").alias("quarter"))
            .agg(F.coalesce(F.sum(F.when(F.col("running"), F.col("gap"))), F.lit(0))
                 .cast("long").alias("run_min"),
                 F.coalesce(F.sum(F.when(~F.col("running"), F.col("gap"))), F.lit(0))
                 .cast("long").alias("down_min")))


def run_ledger_year(readings: DataFrame) -> DataFrame:
    """The yearly ledger in wide form: run and down minutes of the four quarters (0 for a
    quarter without gaps), the last row's status and its mean current."""
    rows = _run_rows(readings, F.year("event_time"))
    q = F.quarter("event_time")
    sums = []
    for n in (1, 2, 3, 4):
        sums.append(F.coalesce(F.sum(F.when(F.col("running") & (q == n), F.col("gap"))),
                               F.lit(0)).cast("long").alias(f"run_min_q{n}"))
        sums.append(F.coalesce(F.sum(F.when(~F.col("running") & (q == n), F.col("gap"))),
                               F.lit(0)).cast("long").alias(f"down_min_q{n}"))
    last = F.struct(F.when(F.col("running"), 0).otherwise(1).alias("status"),
                    F.col("m").alias("m"))
    g = rows.groupBy("device_id", F.col("_scope").cast("int").alias("year")).agg(
        *sums, F.max_by(last, F.struct(*ORDER)).alias("_last"))
    return g.select("device_id", "year", *[c for n in (1, 2, 3, 4)
                                           for c in (f"run_min_q{n}", f"down_min_q{n}")],
                    F.col("_last.status").cast("int").alias("status"),
                    F.col("_last.m").alias("last_current"))


def seed_fault_ledger(devices: DataFrame, first: str = FIRST_MONTH,
                      last: str = LAST_MONTH) -> DataFrame:
    """One row per device and month: full run time (days x 1440 minutes), no down time,
    status 0."""
    months = devices.select("device_id", F.explode(month_sequence(first, last)).alias("_m"))
    return months.select(
        "device_id", F.date_format("_m", "yyyy-MM").alias("period"),
        (F.dayofmonth(F.last_day("_m")) * MINUTES_PER_DAY).cast("double").alias("run_min"),
        F.lit(0.0).alias("down_min"), F.lit(0).alias("status"))


def fault_ledger(signals: DataFrame, seed: DataFrame, variable: str) -> DataFrame:
    """Settle a status signal (fan status, breaker trip) into a seeded monthly ledger.

    Within each device and month, the gap in fractional minutes after every row with value 1
    moves from run to down time; a fault still open at month end is not settled. ``status``
    is the month's last value, 0 without rows. Devices outside the seed are ignored."""
    rows = (signals.where((F.col("variable") == variable) & F.col("value").isNotNull())
            .select("device_id", "event_time", "seq", "value")
            .withColumn("period", month_label(F.col("event_time"))))
    keys = ["device_id", "period"]
    unique = drop_copies(rows, keys, ORDER, ["seq"])
    rows = neighbours(unique, keys, ORDER, ["event_time"], prev=False, edges_from=rows)
    gap = _fractional(F.col("event_time"), F.col("next_event_time"), 60_000_000.0)
    moved = (rows.groupBy(*keys)
             .agg(F.sum(F.when((F.col("value") == 1) & F.col("next_event_time").isNotNull(), gap))
                  .alias("_down"),
                  F.max_by("value", F.struct(*ORDER)).alias("_status")))
    out = seed.join(moved, keys, "left")
    down = F.coalesce(F.col("_down"), F.lit(0.0))
    return out.select("device_id", "period", (F.col("run_min") - down).alias("run_min"),
                      (F.col("down_min") + down).alias("down_min"),
                      F.coalesce(F.col("_status"), F.col("status")).cast("int").alias("status"))


def transfer_switch_ledger(signals: DataFrame, quick_break: str = "ATSQuickBreak",
                           position: str = "ATSSwitchPosition") -> DataFrame:
    """Per transfer switch over its whole history: hours after a quick-break value 0 (run) or
    1 (down) until the next quick-break row, and the number of switch-position rows that
    follow a 0 (``off_count``) or a 1 (``on_count``)."""
    rows = (signals.where(F.col("variable").isin(quick_break, position)
                          & F.col("value").isNotNull())
            .select("device_id", "variable", "event_time", "seq", "value"))
    keys = ["device_id", "variable"]
    unique = drop_copies(rows, keys, ORDER, ["seq"])
    rows = neighbours(unique, keys, ORDER, ["event_time"], prev=False, edges_from=rows)
    has_next = F.col("next_event_time").isNotNull()
    hours = _fractional(F.col("event_time"), F.col("next_event_time"), 3_600_000_000.0)
    is_qb, is_pos = F.col("variable") == quick_break, F.col("variable") == position
    g = rows.groupBy("device_id").agg(
        F.sum(F.when(is_qb & has_next & (F.col("value") == 0), hours)).alias("run_hours"),
        F.sum(F.when(is_qb & has_next & (F.col("value") == 1), hours)).alias("down_hours"),
        F.count_if(is_pos & has_next & (F.col("value") == 0)).alias("off_count"),
        F.count_if(is_pos & has_next & (F.col("value") == 1)).alias("on_count"))
    return g.select("device_id", F.coalesce("run_hours", F.lit(0.0)).alias("run_hours"),
                    F.coalesce("down_hours", F.lit(0.0)).alias("down_hours"),
                    F.col("off_count").cast("long"), F.col("on_count").cast("long"))
