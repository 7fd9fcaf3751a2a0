"""What the histories tell beyond the periodic reports: causes of alarms, corrected alarm reports, energy by day
and the reliability of equipment models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchyard.operators.dims import bounded_broadcast
from switchyard.operators.ordered import neighbours
from switchyard.operators.widen import is_lv, is_mv
from switchyard.plans.closing import DATA_END
from switchyard.session import cut_lineage, scratch_path
from switchyard.sources.history import write_report
from switchyard.sources.tables import read_table

ORDER = ("event_time", "seq")
CAUSE_SECONDS = 3600


def changes(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """Signals whose value differs from the one before of their device and variable."""
    rows = read_table(spark, folder, "signal_history").where(F.col("value").isNotNull())
    rows = (rows if where is None else rows.where(where)).select("device_id", "variable", *ORDER, "value", "level")
    rows = rows.dropDuplicates(["seq", "variable"])
    found = neighbours(rows, ["device_id", "variable"], list(ORDER), ["value"], nxt=False)
    return found.where(F.col("is_first") | (F.col("prev_value") != F.col("value"))).select(*rows.columns)


def alarm_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raised alarm with the upstream alarm of the hour before that probably set it off."""
    raised = cut_lineage(changes(spark, folder).where((F.col("value") == 1) & F.col("level").isNotNull()).drop("value"))
    parents = read_table(spark, folder, "assets").select("device_id", F.col("parent_id").alias("parent"))
    above = parents.join(parents.toDF("parent", "grandparent"), "parent", "left")
    upstream = above.select("device_id", F.inline(F.array(
        F.struct(F.lit(0).alias("farther"), F.col("parent").alias("cause_device")),
        F.struct(F.lit(1).alias("farther"), F.col("grandparent").alias("cause_device"))))).where(F.col("cause_device").isNotNull())
    # An alarm meets those of its own and of the hour before: each hour of a device is a key of its own.
    hour = F.floor(F.unix_seconds("event_time") / CAUSE_SECONDS)
    causes = raised.select(F.col("device_id").alias("cause_device"), F.col("variable").alias("cause_variable"),
                           F.col("event_time").alias("cause_time"), F.col("seq").alias("cause_seq"),
                           F.explode(F.array(hour, hour + 1)).alias("hour"))
    pairs = raised.join(bounded_broadcast(upstream), "device_id").withColumn("hour", hour).join(causes, ["cause_device", "hour"]).where(
        (F.col("cause_time") <= F.col("event_time")) & (F.col("cause_time") >= F.col("event_time") - F.expr("interval 1 hour"))
        & ((F.col("cause_seq") != F.col("seq")) | (F.col("cause_variable") != F.col("variable"))))
    best = pairs.groupBy("seq", "variable").agg(
        F.max(F.struct("farther", "cause_time", "cause_seq", "cause_variable", "cause_device")).alias("cause"))
    return raised.join(best, ["seq", "variable"], "left").select(
        "device_id", "variable", "event_time", "seq", "level", "cause.cause_device", "cause.cause_variable", "cause.cause_time")


def alarm_report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the monthly alarm reports that late signals changed. Two reports are stored: as first published,
    and with the corrected lines."""
    month = F.date_format("event_time", "yyyy-MM")
    published_at = F.add_months(F.trunc("event_time", "month"), 1).cast("timestamp") + F.expr("interval 1 hour")
    late = F.col("ingest_time") >= published_at
    rows = read_table(spark, folder, "signal_history").where((F.col("value") == 1) & F.col("level").isin(1, 2, 3)).groupBy(
        "seq", "variable", "device_id", "event_time", "level").agg(F.min("ingest_time").alias("ingest_time"))
    lines = cut_lineage(rows.groupBy("device_id", month.alias("period")).agg(
        *[F.count_if(~late & (F.col("level") == k)).alias(f"published{k}") for k in (1, 2, 3)],
        *[F.count_if(F.col("level") == k).alias(f"n{k}") for k in (1, 2, 3)],
        F.max(F.when(late, F.col("ingest_time"))).alias("corrected_at")))
    root = scratch_path(spark, "alarm-report")
    first = lines.select("device_id", "period", *[F.col(f"published{k}").alias(f"n{k}") for k in (1, 2, 3)])
    write_report(first.where("n1 + n2 + n3 > 0"), f"{root}/published")
    write_report(lines.select("device_id", "period", "n1", "n2", "n3"), f"{root}/corrected")
    return lines.where(F.col("corrected_at").isNotNull())


def energy_by_day(readings: DataFrame) -> DataFrame:
    """The rise of each device's ``meter`` spread over the days between its readings. A fall (a new meter)
    counts as none."""
    rows = readings.groupBy("device_id", "event_time").agg(F.max_by("meter", "seq").alias("meter"))
    gaps = neighbours(rows, ["device_id"], ["event_time"], ["event_time", "meter"], prev=False).where(~F.col("is_last"))
    start, stop = F.unix_micros("event_time"), F.unix_micros("next_event_time")
    rate = F.greatest(F.col("next_meter") - F.col("meter"), F.lit(0.0)) / (stop - start)
    last = F.to_date(F.timestamp_micros(stop - 1))
    parts = gaps.select("device_id", start.alias("start"), stop.alias("stop"), rate.alias("rate"),
                        F.explode(F.sequence(F.to_date("event_time"), last)).alias("day"))
    opens = F.unix_micros(F.col("day").cast("timestamp"))
    shared = F.least("stop", opens + 86_400_000_000) - F.greatest("start", opens)
    energy = parts.groupBy("device_id", "day").agg(F.sum(shared * F.col("rate")).alias("energy"))
    counts = rows.groupBy("device_id", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("readings"))
    return energy.join(counts, ["device_id", "day"], "left").select(
        "device_id", "day", "energy", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"))


def device_energy_day(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per device and day from cumulative meters."""
    assets = read_table(spark, folder, "assets")
    parts = []
    for table, meter, test in (("mv_history", "positive_active", is_mv), ("lv_history", "active_electric_degree", is_lv)):
        devices = bounded_broadcast(assets.where(test(F.col("asset_type"))).select("device_id"))
        parts.append(read_table(spark, folder, table).where((F.col(meter) > 0) & (F.col(meter) < float("inf"))).select(
            "device_id", "event_time", "seq", F.col(meter).alias("meter")).join(devices, "device_id", "left_semi"))
    return energy_by_day(cut_lineage(parts[0].unionByName(parts[1])))


def model_reliability(spark: SparkSession, folder: str, until: str = DATA_END) -> DataFrame:
    """Failures, hours in fault and mean times between failures and to repair, by equipment model and year."""
    end = F.lit(until).cast("timestamp")
    by_signal = Window.partitionBy("device_id", "variable").orderBy(*ORDER)
    faults = changes(spark, folder, F.col("event_time") < end).withColumn(
        "stop", F.coalesce(F.lead("event_time").over(by_signal), end)).where((F.col("value") == 1) & (F.col("level") == 1))
    # Faults that overlap or touch are one failure.
    by_device = Window.partitionBy("device_id").orderBy("event_time", "stop")
    reached = F.max("stop").over(by_device.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("event_time") > reached), 1).otherwise(0)
    failures = faults.withColumn("begins", begins).withColumn("failure", F.sum("begins").over(by_device)).groupBy(
        "device_id", "failure").agg(F.min("event_time").alias("start"), F.max("stop").alias("stop"))
    years = failures.select("*", F.explode(F.sequence(F.year("start"), F.year("stop"))).alias("year"))
    opens, closes = F.make_date("year", F.lit(1), F.lit(1)), F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    hours = (F.unix_micros(F.least("stop", closes.cast("timestamp"))) - F.unix_micros(F.greatest("start", opens.cast("timestamp")))) / 3.6e9
    by_year = years.groupBy("device_id", "year").agg(F.count_if(F.year("start") == F.col("year")).alias("failures"), F.sum(hours).alias("hours"))
    assets = read_table(spark, folder, "assets").select("device_id", "asset_type", F.trim("model").alias("model"))
    lines = assets.withColumn("year", F.explode(F.sequence(F.lit(2023), F.year(end)))).join(by_year, ["device_id", "year"], "left")
    total = lines.groupBy("asset_type", "model", "year").agg(
        F.count(F.lit(1)).alias("devices"), F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("fault_hours"))
    watched = (F.unix_seconds(F.least(closes.cast("timestamp"), end)) - F.unix_seconds(opens.cast("timestamp"))) / 3600
    some = F.when(F.col("failures") > 0, F.col("failures"))
    return total.select("*", ((F.col("devices") * watched - F.col("fault_hours")) / some).alias("mtbf_hours"),
                        (F.col("fault_hours") / some).alias("mttr_hours"))


def forecast_load(readings: DataFrame, as_of: str, months: int = 6) -> DataFrame:
    """Mean current of each device in the ``months`` from ``as_of`` on, from its earlier ``readings`` (``device_id,
    event_time, m``): the device's own level times the season.

    All devices share the season, so that one with a short history gets it too. A calendar month that no
    device has seen counts as average."""
    seen = readings.where(F.col("event_time") < F.lit(as_of).cast("timestamp")).groupBy(
        "device_id", F.month("event_time").alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("total"))
    seen = cut_lineage(seen)
    mean = F.sum("total").over(Window.partitionBy("device_id")) / F.sum("n").over(Window.partitionBy("device_id"))
    season = seen.withColumn("mean", mean).groupBy("month").agg((F.sum("total") / F.sum(F.col("n") * F.col("mean"))).alias("factor"))
    level = seen.join(F.broadcast(season), "month").groupBy("device_id").agg(
        (F.sum("total") / F.sum(F.col("n") * F.col("factor"))).alias("level"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    start = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), F.col("ahead"))
    coming = level.withColumn("ahead", ahead).withColumn("start", start).withColumn("month", F.month("start"))
    return coming.join(F.broadcast(season), "month", "left").select(
        "device_id", F.date_format("start", "yyyy-MM").alias("period"),
        (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("load"))


def mv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Mean current of every reading of a running MV device."""
    phases = [F.col(f"{p}_phase_current") for p in "abc"]
    mean = (phases[0] + phases[1] + phases[2]) / 3
    devices = read_table(spark, folder, "assets").where(is_mv(F.col("asset_type"))).select("device_id")
    return read_table(spark, folder, "mv_history").select("device_id", "event_time", "seq", mean.alias("m")).where(
        (F.col("m") >= 1) & (F.col("m") < float("inf"))).dropDuplicates(["seq"]).join(bounded_broadcast(devices), "device_id", "left_semi")


def mv_load_forecast(spark: SparkSession, folder: str, as_of: str = "2025-01-01") -> DataFrame:
    """The load of every MV device in the next six months."""
    return forecast_load(mv_load(spark, folder), as_of)
