"""Jobs that close a period or notice what did not happen: month and quarter closings, overdue
maintenance, and signals that came behind later ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchyard.functions.catalogue import FLOOR, PENALTY
from switchyard.functions.periods import quarter_label
from switchyard.operators.ledgers import seed_fault_ledger
from switchyard.operators.ordered import neighbours
from switchyard.operators.widen import is_lv, is_mv, is_tx
from switchyard.plans.common import signals
from switchyard.session import scratch_path
from switchyard.sources.history import append_history, write_report
from switchyard.sources.tables import read_table
from switchyard.streaming import tables

DATA_END = "2025-07-01 00:00:00"
FIRST_MONTH, LAST_MONTH = "2023-01", "2025-06"
# Calendar months after a service, and the alarm raised then.
MAINTENANCE_LIMITS = ((23, "NoMaintenanceNearlyYears", 3), (24, "NoMaintenanceMore2Years", 2), (48, "NoMaintenanceMore4Years", 1))
MAINTAINED = ("ATS", *[f"LV Switchgear-{k}" for k in ("ATS", "Incoming", "Coupler", "Feeder", "Capacitor", "Drawer")])


def _time(text: str) -> Column:
    return F.lit(text).cast("timestamp")


def _stored_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Write a report, replacing earlier rows of its periods, and read it back."""
    path = scratch_path(spark, name)
    write_report(report, path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def overdue_alarms(log: DataFrame, assets: DataFrame, until: Column) -> DataFrame:
    """An alarm for each limit that passed after a service before the next one: ``event_time`` is the limit,
    ``cleared_at`` the next service."""
    devices = assets.where(F.col("asset_type").isin(*MAINTAINED)).select("device_id")
    services = log.where(F.lower(F.trim("kind")).isin("commissioning", "maintenance") & (F.col("finished_at") <= until)).select(
        "device_id", "finished_at").distinct().join(devices, "device_id", "left_semi")
    following = F.lead("finished_at").over(Window.partitionBy("device_id").orderBy("finished_at"))
    limits = F.array(*[F.struct(F.expr(f"finished_at + make_ym_interval(0, {months})").alias("event_time"),
                                F.lit(name).alias("variable"), F.lit(level).alias("level"))
                       for months, name, level in MAINTENANCE_LIMITS])
    passed = services.withColumn("cleared_at", following).select("device_id", "cleared_at", F.inline(limits)).where(
        (F.col("event_time") <= until) & (F.col("cleared_at").isNull() | (F.col("cleared_at") > F.col("event_time"))))
    return passed.select("device_id", "event_time", "variable", F.lit(1).alias("value"), "level", "cleared_at")


def maintenance_overdue_alarms(spark: SparkSession, folder: str, until: str = DATA_END) -> DataFrame:
    """Alarms of LV cabinets that ran too long without maintenance, added to a signal history."""
    alarms = overdue_alarms(read_table(spark, folder, "maintenance_log"), read_table(spark, folder, "assets"), _time(until))
    path = scratch_path(spark, "overdue")
    append_history(alarms, path)
    return spark.read.schema(alarms.schema).parquet(path).select(*alarms.columns)


def faults_by_month(rows: DataFrame, last: str = LAST_MONTH) -> DataFrame:
    """Minutes in fault per device and month, and whether the month ended in fault. ``rows`` are the signals of
    one variable per device; a fault lasts from a 1 to the next row and goes on in the next month."""
    end = F.add_months(F.lit(f"{last}-01").cast("date"), 1).cast("timestamp")
    gaps = neighbours(rows, ["device_id"], ["event_time", "seq"], ["event_time"], prev=False).where(
        (F.col("value") == 1) & (F.col("event_time") < end))
    gaps = gaps.select("device_id", F.col("event_time").alias("start"), F.least(F.coalesce("next_event_time", end), end).alias("stop"))
    months = F.sequence(F.trunc("start", "month"), F.trunc("stop", "month"), F.expr("interval 1 month"))
    parts = gaps.withColumn("month", F.explode(months))
    opens, closes = F.col("month").cast("timestamp"), F.add_months("month", 1).cast("timestamp")
    down = F.unix_micros(F.least("stop", closes)) - F.unix_micros(F.greatest("start", opens))
    return parts.groupBy("device_id", F.date_format("month", "yyyy-MM").alias("period")).agg(
        (F.sum(down) / 60_000_000).alias("down_min"), F.max((F.col("stop") >= closes).cast("int")).alias("status"))


def fault_ledger_month_close(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fault ledgers of transformer fans and LV breakers, open faults carried over."""
    assets = read_table(spark, folder, "assets")
    kinds = F.when(is_tx(F.col("asset_type")), "FanOperationStatus").when(is_lv(F.col("asset_type")), "GPI1")
    devices = assets.select("device_id", kinds.alias("variable")).where(F.col("variable").isNotNull())
    rows = signals(spark, folder, F.col("variable").isin("FanOperationStatus", "GPI1") & F.col("value").isNotNull()).join(
        devices, ["device_id", "variable"], "left_semi")
    months = seed_fault_ledger(devices.select("device_id"), FIRST_MONTH, LAST_MONTH).select("device_id", "period")
    down = F.coalesce("down_min", F.lit(0.0))
    ledger = months.join(faults_by_month(rows), ["device_id", "period"], "left").select(
        "device_id", "period", (F.dayofmonth(F.last_day(F.concat("period", F.lit("-01")).cast("date"))) * 1440.0 - down).alias("run_min"),
        down.alias("down_min"), F.coalesce("status", F.lit(0)).alias("status"))
    return _stored_report(spark, ledger, "fault-ledger")


def _score(levels: Sequence[Column]) -> Column:
    """Health score from whether levels 1, 2 and 3 were raised."""
    lost = sum((F.when(raised, PENALTY[k]).otherwise(0) for k, raised in enumerate(levels, 1)), F.lit(0))
    floor = F.when(levels[0], FLOOR[1]).when(levels[1], FLOOR[2]).when(levels[2], FLOOR[3]).otherwise(100)
    return F.greatest(100 - lost, floor).cast("int")


def quarter_close_report(spark: SparkSession, folder: str, as_of: str = "2025-07-10") -> DataFrame:
    """The last complete quarter before ``as_of``: alarms, health score and energy of every device. Only the rows
    of this quarter and, for signals, of the one before are read."""
    end, start, before = [spark.sql(f"SELECT trunc(DATE'{as_of}', 'quarter') - make_ym_interval(0, {m})").first()[0]
                          for m in (0, 3, 6)]

    def within(first, stop) -> Column:
        return (F.col("event_time") >= _time(f"{first}")) & (F.col("event_time") < _time(f"{stop}"))

    raised = read_table(spark, folder, "signal_history").where(
        within(before, end) & (F.col("value") == 1) & F.col("level").isin(1, 2, 3)).select(
        "device_id", "event_time", "seq", "variable", "level").dropDuplicates(["seq", "variable"])
    now = F.col("event_time") >= _time(f"{start}")
    counts = raised.groupBy("device_id").agg(*[F.count_if(now & (F.col("level") == k)).alias(f"n{k}") for k in (1, 2, 3)],
                                             *[F.count_if(~now & (F.col("level") == k)).alias(f"p{k}") for k in (1, 2, 3)])
    used = {}
    for name, table, meter in (("mv", "mv_history", "positive_active"), ("lv", "lv_history", "active_electric_degree")):
        used[name] = read_table(spark, folder, table).where(within(start, end)).groupBy("device_id").agg(
            (F.max(meter) - F.min(meter)).alias(f"{name}_energy"))
    kind = F.col("asset_type")
    lines = read_table(spark, folder, "assets").select("device_id", "asset_type").join(counts, "device_id", "left").join(
        used["mv"], "device_id", "left").join(used["lv"], "device_id", "left")
    n = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n1", "n2", "n3", "p1", "p2", "p3")}
    report = lines.select(
        "device_id", "asset_type", quarter_label(_time(f"{start}")).alias("period"), *[n[c].alias(c) for c in ("n1", "n2", "n3")],
        _score([n[f"n{k}"] > 0 for k in (1, 2, 3)]).alias("score"), _score([n[f"p{k}"] > 0 for k in (1, 2, 3)]).alias("previous_score"),
        F.when(is_mv(kind), F.col("mv_energy")).when(is_lv(kind), F.col("lv_energy")).alias("energy"))
    return _stored_report(spark, report, "quarter-report")


def latest_before(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each arrival (``ingest_time, seq``) the latest event time that arrived before it, of all rows or of
    those equal in ``keys``. Arrivals are ordered within a day; a day adds one row to what later days need."""
    arrivals = rows.groupBy(*keys, "ingest_time", "seq").agg(F.max("event_time").alias("latest")).withColumn(
        "day", F.to_date("ingest_time"))
    earlier = Window.partitionBy(*keys, "day").orderBy("ingest_time", "seq").rowsBetween(Window.unboundedPreceding, -1)
    days = arrivals.groupBy(*keys, "day").agg(F.max("latest").alias("latest"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "day", F.max("latest").over(before).alias("before"))
    return arrivals.withColumn("same_day", F.max("latest").over(earlier)).join(days, [*keys, "day"]).select(
        *keys, "ingest_time", "seq", F.greatest("same_day", "before").alias("latest"))


def late_rows(rows: DataFrame) -> DataFrame:
    """Per device its rows, those behind any row that arrived before, and those behind one of the device."""
    of_all = latest_before(rows, []).withColumnRenamed("latest", "of_all")
    of_device = latest_before(rows, ["device_id"]).withColumnRenamed("latest", "of_device")
    compared = rows.join(of_device, ["device_id", "ingest_time", "seq"]).join(of_all, ["ingest_time", "seq"])
    return compared.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("event_time") < F.col("of_all")).alias("late_rows"),
        F.count_if(F.col("event_time") < F.col("of_device")).alias("late_in_device"))


def signal_history_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How many signals of each device arrived behind later ones, from a stream stored by arrival."""
    root = scratch_path(spark, "arrivals")
    history = tables.by_date(spark, f"{root}/signals", "ingest_time", "month")
    tables.run_available(tables.read_stored(spark, f"{folder.rstrip('/')}/signal_history.parquet"), f"{root}/progress",
                         tables.store_signals(history))
    return late_rows(history.read().select("device_id", "event_time", "ingest_time", "seq", "variable"))
