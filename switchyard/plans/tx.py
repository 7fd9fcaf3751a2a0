"""Transformer reports: health, alarms, supply and loss, load, utilisation and fan run time.

A transformer has no current meter of its own; its load and run time come from its MV feeder
(``parent_id``), and its losses from the feeder's meter minus its LV children's meters. Feeder
and child measures are aggregated per device and period first and joined to the transformer
afterwards, so the joins only ever see one row per device and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.metrics import MV_CURRENTS, MV_VOLTAGES
from switchyard.functions.periods import month_label
from switchyard.functions.ratings import rated_kva
from switchyard.operators.relational import join_groups
from switchyard.operators.compare import compare_periods
from switchyard.operators.dims import bounded_broadcast
from switchyard.operators.extremes import (extreme_months, phase_max, phase_mean, phase_min,
                                           top_k)
from switchyard.operators.ledgers import fault_ledger, run_ledger_quarters, seed_fault_ledger
from switchyard.operators.scoring import alarm_profile, health_grade, health_score
from switchyard.plans.common import (BUS, SITE, TX_CLASS, attach, by_grain, devices, history,
                                     months_by_grain, signals)
from switchyard.plans.mv import ledger_hours
from switchyard.sources.tables import read_table

GRAIN_KEYS = ("grain", "period")
FAN = "FanOperationStatus"


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return devices(spark, folder, "tx")


# ----------------------------------------------------------------------------- health, alarms
def device_health(spark: SparkSession, folder: str) -> DataFrame:
    """Score per transformer and period over the whole period's raised alarms."""
    sig = signals(spark, folder, (F.col("value") == 1) & F.col("level").isNotNull(), dedup=False)
    rows = by_grain(attach(sig, _tx(spark, folder), BUS))
    return health_score(rows, ["device_id", *BUS, *GRAIN_KEYS])


def tx_health(spark: SparkSession, folder: str) -> DataFrame:
    """Health score and grade per transformer and period, with change in score."""
    h = device_health(spark, folder).select("device_id", *GRAIN_KEYS, "score").withColumn(
        "grade", health_grade(F.col("score")))
    return compare_periods(h, ["device_id"], "score")


def tx_fleet_health(spark: SparkSession, folder: str) -> DataFrame:
    """Mean transformer score and its grade per bus and period; the change compares the
    truncated mean."""
    g = device_health(spark, folder).groupBy(*BUS, *GRAIN_KEYS).agg(
        F.avg("score").alias("score"))
    g = g.withColumn("grade", health_grade(F.col("score"))).withColumn(
        "_whole", F.floor("score").cast("int"))
    return compare_periods(g, list(BUS), "_whole").drop("_whole")


def _alarm_rows(spark: SparkSession, folder: str) -> DataFrame:
    return by_grain(attach(signals(spark, folder, F.col("value") == 1), _tx(spark, folder), SITE))


def tx_alarm_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm counts and shares by level and the top alarm per transformer and period."""
    return alarm_profile(_alarm_rows(spark, folder), ["device_id", *GRAIN_KEYS])


def tx_fleet_alarm_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm profile per transformer site and period."""
    return alarm_profile(_alarm_rows(spark, folder), [*SITE, *GRAIN_KEYS])


# ----------------------------------------------------------------------------- supply and load
def feeder_measures(spark: SparkSession, folder: str, monthly: bool = False) -> DataFrame:
    """Per MV device and period (or month): mean current, mean voltage, meter range of
    positive active energy and the current extremes."""
    rows = history(spark, folder, "mv_history", (*MV_CURRENTS, *MV_VOLTAGES, "positive_active"))
    if monthly:
        rows = rows.withColumn("period", month_label(F.col("event_time")))
        keys = ["device_id", "period"]
    else:
        rows = by_grain(rows)
        keys = ["device_id", *GRAIN_KEYS]
    return rows.groupBy(*keys).agg(
        phase_mean(*MV_CURRENTS).alias("current"), phase_mean(*MV_VOLTAGES).alias("voltage"),
        (F.max("positive_active") - F.min("positive_active")).alias("feeder_energy"),
        phase_max(*MV_CURRENTS).alias("max_current"),
        phase_min(*MV_CURRENTS).alias("min_current"))


def _with_feeder(tx: DataFrame, measures: DataFrame) -> DataFrame:
    """Transformers joined to their feeder's measures (inner: no feeder rows, no row)."""
    dim = bounded_broadcast(tx.select("device_id", F.col("parent_id").alias("_feeder"), *BUS,
                                      "rating"))
    return measures.withColumnRenamed("device_id", "_feeder").join(dim, "_feeder", "inner")


def tx_load_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly load per transformer from its MV feeder's mean current and voltage."""
    m = _with_feeder(_tx(spark, folder), feeder_measures(spark, folder, monthly=True))
    return m.select("device_id", "period", "current", "voltage",
                    (F.col("current") * F.col("voltage")).alias("load"))


def _child_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the LV children's active-energy meter ranges per transformer and period."""
    rows = by_grain(history(spark, folder, "lv_history", ("active_electric_degree",),
                            dedup=False))
    per_child = rows.groupBy("device_id", *GRAIN_KEYS).agg(
        (F.max("active_electric_degree") - F.min("active_electric_degree")).alias("_range"))
    parents = read_table(spark, folder, "assets").where(F.col("parent_id").isNotNull()).select(
        "device_id", F.col("parent_id").alias("_tx"))
    return (per_child.join(bounded_broadcast(parents), "device_id", "inner")
            .groupBy("_tx", *GRAIN_KEYS).agg(F.sum("_range").alias("child_energy")))


def device_supply(spark: SparkSession, folder: str) -> DataFrame:
    m = _with_feeder(_tx(spark, folder), feeder_measures(spark, folder))
    kids = _child_energy(spark, folder).withColumnRenamed("_tx", "device_id")
    m = m.join(kids, ["device_id", *GRAIN_KEYS], "left")
    kva = rated_kva(F.col("rating"))
    load = F.col("current") * F.col("voltage")
    loss = F.col("feeder_energy") - F.coalesce(F.col("child_energy"), F.lit(0.0))
    out = m.select("device_id", *BUS, *GRAIN_KEYS, load.alias("load"),
                   F.try_divide(load, kva).alias("load_ratio"), loss.alias("loss"),
                   F.try_divide(loss, kva).alias("loss_ratio"))
    return out.withColumn("label", F.when(F.col("loss_ratio") > 0.1, "attention")
                          .otherwise("reasonable"))


def tx_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Load and energy loss per transformer and period from its MV feeder and LV children."""
    return device_supply(spark, folder).select("device_id", *GRAIN_KEYS, "load", "load_ratio",
                                               "loss", "loss_ratio", "label")


def tx_supply_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change in energy loss per transformer between adjacent periods."""
    s = device_supply(spark, folder).select("device_id", *GRAIN_KEYS, "loss", "loss_ratio",
                                            "label")
    return compare_periods(s, ["device_id"], "loss")


def tx_fleet_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Mean load, load ratio, loss and loss ratio per transformer class and period, with the
    change in mean loss."""
    g = device_supply(spark, folder).groupBy(*TX_CLASS, *GRAIN_KEYS).agg(
        *[F.avg(c).alias(c) for c in ("load", "load_ratio", "loss", "loss_ratio")])
    return compare_periods(g, list(TX_CLASS), "loss")


def tx_top3_load(spark: SparkSession, folder: str) -> DataFrame:
    """The three most loaded transformers per class and period ('' for unused places)."""
    return top_k(device_supply(spark, folder), [*TX_CLASS, *GRAIN_KEYS], "load", "device_id", 3)


# ----------------------------------------------------------------------------- utilisation
def device_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Feeder run and down hours per transformer and period."""
    rows = read_table(spark, folder, "mv_history").select("device_id", "event_time", "seq",
                                                          *MV_CURRENTS)
    hours = ledger_hours(run_ledger_quarters(rows))
    return _with_feeder(_tx(spark, folder), hours)


def tx_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Run and down hours and utilisation per transformer and period, with change."""
    u = device_utilisation(spark, folder).select("device_id", *GRAIN_KEYS, "run_hours",
                                                 "down_hours", "utilisation")
    return compare_periods(u, ["device_id"], "run_hours")


def tx_fleet_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Total run and down hours and mean utilisation per transformer class and period."""
    g = device_utilisation(spark, folder).groupBy(*TX_CLASS, *GRAIN_KEYS).agg(
        F.sum("run_hours").alias("run_hours"), F.sum("down_hours").alias("down_hours"),
        F.avg("utilisation").alias("utilisation"))
    return compare_periods(g, list(TX_CLASS), "run_hours")


def device_usage_stats(spark: SparkSession, folder: str) -> DataFrame:
    monthly = months_by_grain(tx_load_month(spark, folder).withColumnRenamed("period", "month"))
    months = extreme_months(monthly, ["device_id", *GRAIN_KEYS], "load")
    stats = _with_feeder(_tx(spark, folder), feeder_measures(spark, folder)).select(
        "device_id", *TX_CLASS, *GRAIN_KEYS, "max_current", "min_current",
        F.col("current").alias("mean_current"))
    return months.join(stats, ["device_id", *GRAIN_KEYS], "inner")


def tx_usage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per transformer and period: months of least and most load, and the feeder's current
    extremes and mean."""
    return device_usage_stats(spark, folder).select(
        "device_id", *GRAIN_KEYS, "min_month", "max_month", "max_current", "min_current",
        "mean_current")


def tx_fleet_usage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per transformer class and period: the months of the lowest and highest device-month
    load (ties to the earlier month, then the smaller device) and the largest, smallest and
    mean of the device current statistics."""
    loads = attach(tx_load_month(spark, folder).withColumnRenamed("period", "month"),
                   _tx(spark, folder), TX_CLASS)
    months = extreme_months(months_by_grain(loads), [*TX_CLASS, *GRAIN_KEYS], "load",
                            ties=("device_id",))
    stats = device_usage_stats(spark, folder).groupBy(*TX_CLASS, *GRAIN_KEYS).agg(
        F.max("max_current").alias("max_current"), F.min("min_current").alias("min_current"),
        F.avg("mean_current").alias("mean_current"))
    return join_groups(months, stats, [*TX_CLASS, *GRAIN_KEYS])


# ----------------------------------------------------------------------------- fan
def fault_ledger_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fault ledger seed for every transformer and LV device: full run time."""
    assets = read_table(spark, folder, "assets")
    t = F.col("asset_type")
    seeded = assets.where((t == "Transformer") | (t == "ATS") | t.startswith("LV Switchgear"))
    return seed_fault_ledger(seeded.select("device_id"))


def tx_fan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fan run and fault minutes per transformer from fan status signals."""
    seed = seed_fault_ledger(_tx(spark, folder).select("device_id"))
    sig = signals(spark, folder, F.col("variable") == FAN, dedup=False)
    return fault_ledger(sig, seed, FAN)


def _fan_periods(spark: SparkSession, folder: str) -> DataFrame:
    ledger = tx_fan_ledger(spark, folder).withColumnRenamed("period", "month")
    return months_by_grain(ledger)


def tx_fan_runtime(spark: SparkSession, folder: str) -> DataFrame:
    """Fan run minutes per transformer and period, with change."""
    g = _fan_periods(spark, folder).groupBy("device_id", *GRAIN_KEYS).agg(
        F.sum("run_min").alias("run_min"))
    return compare_periods(g, ["device_id"], "run_min")


def tx_fleet_fan_runtime(spark: SparkSession, folder: str) -> DataFrame:
    """Fan run minutes per transformer bus and rating and period, with change."""
    rows = attach(_fan_periods(spark, folder), _tx(spark, folder), (*BUS, "rating"))
    keys = [*BUS, "rating"]
    g = rows.groupBy(*keys, *GRAIN_KEYS).agg(F.sum("run_min").alias("run_min"))
    return compare_periods(g, keys, "run_min")


def tx_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum of the four winding temperatures per transformer every 8 hours,
    from transformer reading messages (absent readings count as 0, as stored)."""
    from switchyard.functions.metrics import TX_METRICS
    from switchyard.functions.periods import subday_bucket
    from switchyard.plans.ingest import tx_reading_ingest

    rows = tx_reading_ingest(spark, folder).withColumn(
        "bucket", subday_bucket(F.col("event_time"), 8))
    aggs = [a for t in TX_METRICS for a in (F.avg(t).alias(f"avg_{t}"), F.max(t).alias(f"max_{t}"))]
    return rows.groupBy("device_id", "bucket").agg(*aggs)
