"""Calendar periods: month, quarter and year labels, sub-day buckets and period lengths.

Labels: month ``yyyy-MM``, quarter ``yyyy-q`` (``2024-3``), year ``yyyy``. All periods are
half-open UTC calendar periods of the event time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("quarter", "year")
# Hours credited to a period when run time is turned into utilisation.
PERIOD_HOURS = {"quarter": 2160.0, "year": 8760.0}


def month_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def quarter_label(ts: Column) -> Column:
    return F.concat(F.year(ts).cast("string"), F.lit("-"), F.quarter(ts).cast("string"))


def year_label(ts: Column) -> Column:
    return F.year(ts).cast("string")


def grain_periods(ts: Column) -> Column:
    """Array of (grain, period) for the quarter and the year containing ``ts``; explode it."""
    return F.array(
        F.struct(F.lit("quarter").alias("grain"), quarter_label(ts).alias("period")),
        F.struct(F.lit("year").alias("grain"), year_label(ts).alias("period")),
    )


def month_to_quarter(month: Column) -> Column:
    """``yyyy-MM`` to ``yyyy-q``."""
    m = F.substring(month, 6, 2).cast("int")
    return F.concat(F.substring(month, 1, 4), F.lit("-"), (F.floor((m - 1) / 3) + 1).cast("string"))


def quarter_to_year(quarter: Column) -> Column:
    return F.substring(quarter, 1, 4)


def month_periods(month: Column) -> Column:
    """Array of (grain, period) for the quarter and year of a month label; explode it."""
    return F.array(
        F.struct(F.lit("quarter").alias("grain"), month_to_quarter(month).alias("period")),
        F.struct(F.lit("year").alias("grain"), F.substring(month, 1, 4).alias("period")),
    )


def previous_period(grain: Column, period: Column) -> Column:
    """Label of the calendar period right before ``period`` of the same grain."""
    y = F.substring(period, 1, 4).cast("int")
    q = F.substring(period, 6, 1).cast("int")
    prev_quarter = F.when(q == 1, F.concat((y - 1).cast("string"), F.lit("-4"))).otherwise(
        F.concat(y.cast("string"), F.lit("-"), (q - 1).cast("string")))
    return F.when(grain == "quarter", prev_quarter).otherwise((y - 1).cast("string"))


def period_hours(grain: Column) -> Column:
    return F.when(grain == "quarter", F.lit(PERIOD_HOURS["quarter"])).otherwise(
        F.lit(PERIOD_HOURS["year"]))


def subday_bucket(ts: Column, hours: int) -> Column:
    """Label of the ``hours``-long bucket from UTC midnight holding ``ts``: its last second,
    such as ``2024-01-05 07:59:59`` for the first 8-hour bucket of that day."""
    start = F.date_trunc("day", ts) + F.make_dt_interval(
        F.lit(0), F.floor(F.hour(ts) / hours) * hours, F.lit(0), F.lit(0))
    end = start + F.expr(f"INTERVAL {hours * 3600 - 1} SECONDS")
    return F.date_format(end, "yyyy-MM-dd HH:mm:ss")


def month_sequence(first: str, last: str) -> Column:
    """Array of month-start dates from ``first`` to ``last`` (``yyyy-MM``), inclusive."""
    return F.sequence(F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")),
                      F.expr("INTERVAL 1 MONTH"))


# Grains of ``assign_period``: sub-day buckets from UTC midnight and calendar periods.
SUBDAY_HOURS = {"6h": 6, "8h": 8}


def period_start(ts: Column, grain: str) -> Column:
    """Start of the period of ``grain`` holding ``ts``."""
    if grain in SUBDAY_HOURS:
        n = SUBDAY_HOURS[grain]
        return F.date_trunc("day", ts) + F.make_dt_interval(
            F.lit(0), F.floor(F.hour(ts) / n) * n, F.lit(0), F.lit(0))
    return F.date_trunc(grain, ts)


def period_label(ts: Column, grain: str) -> Column:
    """Label of the period of ``grain`` holding ``ts`` (sub-day buckets by their last
    second, months ``yyyy-MM``, quarters ``yyyy-q``, years ``yyyy``)."""
    if grain in SUBDAY_HOURS:
        return subday_bucket(ts, SUBDAY_HOURS[grain])
    return {"month": month_label, "quarter": quarter_label, "year": year_label}[grain](ts)


def assign_period(df, grain: str, ts: str = "event_time", as_of: str | None = None):
    """Add ``period`` (and ``period_start``) of ``grain`` to each row. With ``as_of``
    (``yyyy-MM-dd HH:mm:ss`` UTC) only rows of the last period completed at that instant
    are kept, the period a scheduled report covers."""
    out = df.withColumn("period_start", period_start(F.col(ts), grain)).withColumn(
        "period", period_label(F.col(ts), grain))
    if as_of is None:
        return out
    current = period_start(F.to_timestamp(F.lit(as_of)), grain)
    if grain in SUBDAY_HOURS:
        previous = current - F.make_dt_interval(F.lit(0), F.lit(SUBDAY_HOURS[grain]),
                                                 F.lit(0), F.lit(0))
    else:
        months = {"month": 1, "quarter": 3, "year": 12}[grain]
        previous = F.add_months(current, -months).cast("timestamp")
    return out.where((F.col(ts) >= previous) & (F.col(ts) < current))
