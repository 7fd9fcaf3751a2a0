"""Medium-voltage switchgear reports: health, alarms, condition, energy, load and utilisation.

Every job reads the history tables and the asset register of a deployment folder and
returns one lazy DataFrame. Period reports return the quarter and the year grains together
(columns ``grain`` and ``period``). Roll-ups are staged where the business rule asks for it
(a year score is the mean of its quarter scores, not of its months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.metrics import MV_CURRENTS, MV_TEMPERATURES, MV_VOLTAGES
from switchyard.functions.periods import (month_label, month_to_quarter, period_hours,
                                          quarter_to_year, subday_bucket)
from switchyard.functions.ratings import rated_amps
from switchyard.operators.relational import join_groups
from switchyard.operators.compare import compare_periods
from switchyard.operators.extremes import extreme_months, phase_max, phase_mean, phase_min
from switchyard.operators.ledgers import run_ledger_month, run_ledger_quarters
from switchyard.operators.scoring import alarm_profile, grade_counts, health_score
from switchyard.plans.common import (BUS, SITE, attach, by_grain, devices, history,
                                     months_by_grain, signals)

GRAIN_KEYS = ("grain", "period")


# ----------------------------------------------------------------------------- health
def monthly_health(sig: DataFrame, mv: DataFrame) -> DataFrame:
    """Monthly score per MV device with its site columns and score weight."""
    rows = attach(sig.withColumn("period", month_label(F.col("event_time"))), mv,
                  (*SITE, "score_weight"))
    return health_score(rows, ["device_id", "period", *SITE, "score_weight"])


def _raised_signals(spark: SparkSession, folder: str) -> DataFrame:
    return signals(spark, folder, (F.col("value") == 1) & F.col("level").isNotNull(),
                   dedup=False)


def mv_health_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly health score per MV device from its raised alarm levels."""
    m = monthly_health(_raised_signals(spark, folder), devices(spark, folder, "mv"))
    return m.select("device_id", "period", "score", "score_weight", *SITE)


def staged_means(monthly: DataFrame, keys: list[str], value: str, truncate: bool) -> DataFrame:
    """Quarter value = mean of the quarter's monthly values; year value = mean of the year's
    quarter values. With ``truncate`` both means are floored to integers."""
    fix = (lambda c: F.floor(c).cast("int")) if truncate else (lambda c: c)
    q = (monthly.withColumn("_q", month_to_quarter(F.col("period")))
         .groupBy(*keys, "_q").agg(fix(F.avg(value)).alias(value)))
    y = (q.withColumn("_y", quarter_to_year(F.col("_q")))
         .groupBy(*keys, "_y").agg(fix(F.avg(value)).alias(value)))
    return (q.select(*keys, F.lit("quarter").alias("grain"), F.col("_q").alias("period"), value)
            .unionByName(y.select(*keys, F.lit("year").alias("grain"),
                                  F.col("_y").alias("period"), value)))


def device_period_health(spark: SparkSession, folder: str) -> DataFrame:
    m = monthly_health(_raised_signals(spark, folder), devices(spark, folder, "mv"))
    return staged_means(m, ["device_id", *SITE], "score", truncate=True)


def mv_health(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly and yearly MV health score per device, with change against the previous
    period."""
    p = device_period_health(spark, folder).select("device_id", *GRAIN_KEYS, "score")
    return compare_periods(p, ["device_id"], "score")


def fleet_monthly_health(spark: SparkSession, folder: str) -> DataFrame:
    m = monthly_health(_raised_signals(spark, folder), devices(spark, folder, "mv"))
    weighted = F.col("score") * F.coalesce(F.col("score_weight"), F.lit(0.0))
    return m.groupBy(*SITE, "period").agg(F.sum(weighted).alias("score"))


def mv_fleet_health_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly weighted health score per MV site (weights are not normalised)."""
    return fleet_monthly_health(spark, folder).select(*SITE, "period", "score")


def mv_fleet_health(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly and yearly weighted health score per MV site, with change."""
    staged = staged_means(fleet_monthly_health(spark, folder), list(SITE), "score", False)
    return compare_periods(staged, list(SITE), "score")


def health_band(score) -> F.Column:
    """Health grade bands of a device score: (80, 100] excellent, (60, 80] good, else poor."""
    return (F.when((score > 80) & (score <= 100), "excellent")
            .when((score > 60) & (score <= 80), "good").otherwise("poor"))


def mv_fleet_health_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Number of MV devices per health grade per site and period."""
    p = device_period_health(spark, folder)
    return grade_counts(p, [*SITE, *GRAIN_KEYS], health_band(F.col("score")))


# ----------------------------------------------------------------------------- alarms
def _alarm_rows(spark: SparkSession, folder: str, keys) -> DataFrame:
    sig = signals(spark, folder, F.col("value") == 1)
    return by_grain(attach(sig, devices(spark, folder, "mv"), keys))


def mv_alarm_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm counts and shares by level and the most frequent alarm per MV device and
    period."""
    return alarm_profile(_alarm_rows(spark, folder, SITE), ["device_id", *GRAIN_KEYS])


def mv_fleet_alarm_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm profile per MV site and period."""
    return alarm_profile(_alarm_rows(spark, folder, SITE), [*SITE, *GRAIN_KEYS])


# ----------------------------------------------------------------------------- readings
def mv_readings(spark: SparkSession, folder: str, columns, asset_columns=BUS,
                dedup: bool = True) -> DataFrame:
    """MV history of MV devices, copies once (unless only extremes are taken), with the asked
    asset columns."""
    rows = history(spark, folder, "mv_history", columns, dedup=dedup)
    return attach(rows, devices(spark, folder, "mv"), asset_columns)


def mv_voltage_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Mean MV line voltage per bus every 8 hours (zeros included)."""
    rows = mv_readings(spark, folder, MV_VOLTAGES).withColumn(
        "bucket", subday_bucket(F.col("event_time"), 8))
    return rows.groupBy(*BUS, "bucket").agg(phase_mean(*MV_VOLTAGES).alias("voltage"))


def mv_power_factor(spark: SparkSession, folder: str) -> DataFrame:
    """MV power factor per bus every 6 hours as ``P / (P + Q)`` of the mean active and
    reactive power, null when ``P + Q`` is 0."""
    rows = mv_readings(spark, folder, ("active_power", "reactive_power")).withColumn(
        "bucket", subday_bucket(F.col("event_time"), 6))
    g = rows.groupBy(*BUS, "bucket").agg(F.avg("active_power").alias("p"),
                                        F.avg("reactive_power").alias("q"))
    return g.select(*BUS, "bucket",
                    F.try_divide(F.col("p"), F.col("p") + F.col("q")).alias("power_factor"))


def mv_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum of the nine cabinet temperatures per MV device every 8 hours."""
    rows = mv_readings(spark, folder, MV_TEMPERATURES, ()).withColumn(
        "bucket", subday_bucket(F.col("event_time"), 8))
    aggs = [a for t in MV_TEMPERATURES
            for a in (F.avg(t).alias(f"avg_{t}"), F.max(t).alias(f"max_{t}"))]
    return rows.groupBy("device_id", "bucket").agg(*aggs)


def device_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Active and reactive energy (meter range) per MV device and period."""
    rows = by_grain(mv_readings(spark, folder, ("positive_active", "positive_reactive"),
                                dedup=False))
    g = rows.groupBy("device_id", *BUS, *GRAIN_KEYS).agg(
        (F.max("positive_active") - F.min("positive_active")).alias("active"),
        (F.max("positive_reactive") - F.min("positive_reactive")).alias("reactive"))
    return g.withColumn("total", F.col("active") + F.col("reactive"))


def _share_label(share) -> F.Column:
    return F.when(share > 0.1, "attention").otherwise("reasonable")


def mv_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per MV device and period, reactive share and change in total energy."""
    e = device_energy(spark, folder)
    share = F.col("reactive") / (F.col("total") + 0.01)
    e = e.select("device_id", *GRAIN_KEYS, "active", "reactive", "total",
                 share.alias("share")).withColumn("label", _share_label(F.col("share")))
    return compare_periods(e, ["device_id"], "total")


def mv_fleet_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean device energy per MV bus and period, reactive share and change in mean total."""
    g = device_energy(spark, folder).groupBy(*BUS, *GRAIN_KEYS).agg(
        F.avg("active").alias("active"), F.avg("reactive").alias("reactive"),
        F.avg("total").alias("total"))
    g = g.withColumn("share", F.try_divide(F.col("reactive"), F.col("total"))).withColumn(
        "label", _share_label(F.col("share")))
    return compare_periods(g, list(BUS), "total")


def device_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Mean phase current over rated amps per MV device and period (null without an amps
    rating), with the site columns and load weight."""
    rows = by_grain(mv_readings(spark, folder, MV_CURRENTS, (*SITE, "rating", "load_weight")))
    g = rows.groupBy("device_id", *SITE, "rating", "load_weight", *GRAIN_KEYS).agg(
        phase_mean(*MV_CURRENTS).alias("_current"))
    return g.withColumn("load_factor", F.try_divide(F.col("_current"),
                                                    rated_amps(F.col("rating"))))


def mv_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Load factor per MV device and period, with change against the previous period."""
    lf = device_load_factor(spark, folder).select("device_id", *GRAIN_KEYS, "load_factor")
    return compare_periods(lf, ["device_id"], "load_factor")


def mv_fleet_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Load factor weighted by the fleet load weight per MV site and period, with change."""
    weighted = F.coalesce(F.col("load_factor") * F.col("load_weight"), F.lit(0.0))
    g = device_load_factor(spark, folder).groupBy(*SITE, *GRAIN_KEYS).agg(
        F.sum(weighted).alias("load_factor"))
    return compare_periods(g, list(SITE), "load_factor")


def load_band(lf) -> F.Column:
    """Load grade bands: (0.8, 0.9] excellent, (0.9, 1] poor, anything else good."""
    return (F.when((lf > 0.8) & (lf <= 0.9), "excellent").when((lf > 0.9) & (lf <= 1), "poor")
            .otherwise("good"))


def mv_fleet_load_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Number of MV devices per load grade per site and period."""
    return grade_counts(device_load_factor(spark, folder), [*SITE, *GRAIN_KEYS],
                        load_band(F.col("load_factor")))


# ----------------------------------------------------------------------------- utilisation
def ledger_hours(quarters: DataFrame, keys=("device_id",)) -> DataFrame:
    """Quarter and year run and down hours from a per-quarter minute ledger, with
    utilisation = run hours over the period's hours (2160 or 8760)."""
    q = quarters.select(*keys, F.lit("quarter").alias("grain"),
                        F.concat(F.col("year").cast("string"), F.lit("-"),
                                 F.col("quarter").cast("string")).alias("period"),
                        "run_min", "down_min")
    y = quarters.groupBy(*keys, "year").agg(F.sum("run_min").alias("run_min"),
                                            F.sum("down_min").alias("down_min")).select(
        *keys, F.lit("year").alias("grain"), F.col("year").cast("string").alias("period"),
        "run_min", "down_min")
    both = q.unionByName(y)
    return both.select(*keys, "grain", "period",
                       (F.col("run_min") / 60.0).alias("run_hours"),
                       (F.col("down_min") / 60.0).alias("down_hours")).withColumn(
        "utilisation", F.col("run_hours") / period_hours(F.col("grain")))


def _mv_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    from switchyard.sources.tables import read_table

    rows = read_table(spark, folder, "mv_history").select("device_id", "event_time", "seq",
                                                          *MV_CURRENTS)
    return attach(rows, devices(spark, folder, "mv"), ())


def device_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    hours = ledger_hours(run_ledger_quarters(_mv_ledger_rows(spark, folder)))
    return attach(hours, devices(spark, folder, "mv"), SITE)


def mv_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Run hours and utilisation per MV device and period, with change in run hours."""
    u = device_utilisation(spark, folder).select("device_id", *GRAIN_KEYS, "run_hours",
                                                 "utilisation")
    return compare_periods(u, ["device_id"], "run_hours")


def mv_fleet_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Total run hours and mean utilisation per MV site and period, with change."""
    g = device_utilisation(spark, folder).groupBy(*SITE, *GRAIN_KEYS).agg(
        F.sum("run_hours").alias("run_hours"), F.avg("utilisation").alias("utilisation"))
    return compare_periods(g, list(SITE), "run_hours")


def utilisation_band(u) -> F.Column:
    """Utilisation grade bands: (0.8, 1] excellent, (0.6, 0.8] good, anything else poor."""
    return (F.when((u > 0.8) & (u <= 1), "excellent").when((u > 0.6) & (u <= 0.8), "good")
            .otherwise("poor"))


def mv_fleet_utilisation_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Number of MV devices per utilisation grade per site and period."""
    return grade_counts(device_utilisation(spark, folder), [*SITE, *GRAIN_KEYS],
                        utilisation_band(F.col("utilisation")))


def _current_stats(spark: SparkSession, folder: str, keys) -> DataFrame:
    rows = by_grain(mv_readings(spark, folder, MV_CURRENTS, BUS))
    return rows.groupBy(*keys, *GRAIN_KEYS).agg(
        phase_max(*MV_CURRENTS).alias("max_current"),
        phase_min(*MV_CURRENTS).alias("min_current"),
        phase_mean(*MV_CURRENTS).alias("mean_current"))


def _monthly_run(spark: SparkSession, folder: str) -> DataFrame:
    ledger = run_ledger_month(_mv_ledger_rows(spark, folder))
    return months_by_grain(ledger.withColumnRenamed("period", "month"))


def mv_usage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per MV device and period: months of least and most run time, and the extremes and
    mean of the phase currents."""
    months = extreme_months(_monthly_run(spark, folder), ["device_id", *GRAIN_KEYS], "run_min")
    stats = _current_stats(spark, folder, ["device_id"])
    return months.join(stats, ["device_id", *GRAIN_KEYS], "inner").select(
        "device_id", *GRAIN_KEYS, "min_month", "max_month", "max_current", "min_current",
        "mean_current")


def mv_fleet_usage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per MV bus and period: the months of the lowest and highest single device-month run
    time (ties to the earlier month, then the smaller device), the largest and smallest
    device current and the mean of the device mean currents."""
    monthly = attach(_monthly_run(spark, folder), devices(spark, folder, "mv"), BUS)
    months = extreme_months(monthly, [*BUS, *GRAIN_KEYS], "run_min", ties=("device_id",))
    dev = _current_stats(spark, folder, ["device_id", *BUS])
    stats = dev.groupBy(*BUS, *GRAIN_KEYS).agg(
        F.max("max_current").alias("max_current"), F.min("min_current").alias("min_current"),
        F.avg("mean_current").alias("mean_current"))
    return join_groups(months, stats, [*BUS, *GRAIN_KEYS])


def mv_most_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Per MV site, period and alarm level, the device with the most raised alarms of that
    level (ties to the smaller device id) and its count; stored copies count once."""
    rows = _alarm_rows(spark, folder, SITE).where(F.col("level").isNotNull())
    per_device = rows.groupBy(*SITE, *GRAIN_KEYS, "level", "device_id").agg(
        F.count(F.lit(1)).alias("n"))
    g = per_device.groupBy(*SITE, *GRAIN_KEYS, "level").agg(
        F.min_by(F.struct("device_id", "n"), F.struct(-F.col("n"), F.col("device_id"))).alias("top"))
    return g.select(*SITE, *GRAIN_KEYS, F.col("level").cast("int").alias("level"),
                    F.col("top.device_id").alias("device_id"), F.col("top.n").alias("n"))
