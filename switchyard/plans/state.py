"""Live state and history jobs: latest readings and signals, live health score, run and
fault ledgers, heartbeat merge, count windows, signal segments and lists, history scans.

The batch forms here define each stateful result; the streaming pipelines in
:mod:`switchyard.streaming` maintain the same tables incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.metrics import LV_METRICS, MV_CURRENTS, MV_METRICS
from switchyard.functions.periods import month_label
from switchyard.operators import ledgers, sequences
from switchyard.operators.latest import first_by, latest_by
from switchyard.operators.relational import filter_above
from switchyard.operators.scoring import live_health_score as fold_health
from switchyard.plans.common import ORDER, attach, devices, signals
from switchyard.session import scratch_path
from switchyard.sources import history as store
from switchyard.sources.tables import read_table

SIGNAL_ORDER = ("event_time", "seq", "variable")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def mv_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Current MV reading per device: the row with the greatest (event_time, seq)."""
    return latest_by(_table(spark, folder, "mv_history"), ["device_id"], ORDER,
                     ["event_time", "seq", *MV_METRICS])


def lv_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Current LV reading per device."""
    return latest_by(_table(spark, folder, "lv_history"), ["device_id"], ORDER,
                     ["event_time", "seq", *LV_METRICS])


def latest_signal_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every signal per device and variable."""
    return latest_by(_table(spark, folder, "signal_history"), ["device_id", "variable"], ORDER,
                     ["value", "level", "event_time", "seq"])


def current_state_snapshot_sync(spark: SparkSession, folder: str,
                                target: str | None = None) -> DataFrame:
    """Replace the reporting copy of the MV current-state table with a fresh snapshot and
    return the table as stored afterwards."""
    target = target or scratch_path(spark, "mv-current-state")
    store.sync_snapshot(mv_latest_readings(spark, folder), target)
    return spark.read.parquet(target)


def live_health_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's live health score and worst alarm level folded over its signals."""
    return fold_health(signals(spark, folder, dedup=False), ["device_id"], SIGNAL_ORDER)


def mv_run_ledger_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly run and down minutes per MV device."""
    rows = _table(spark, folder, "mv_history").select("device_id", "event_time", "seq",
                                                      *MV_CURRENTS)
    return ledgers.run_ledger_month(rows)


def mv_run_ledger_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly ledger of run and down minutes per MV device in the four quarters."""
    rows = _table(spark, folder, "mv_history").select("device_id", "event_time", "seq",
                                                      *MV_CURRENTS)
    return ledgers.run_ledger_year(rows)


def ats_signal_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run and down hours from quick-break signals and open/close counts from switch
    position signals per transfer switch."""
    return ledgers.transfer_switch_ledger(signals(spark, folder, dedup=False))


def liveness_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One liveness value per heartbeat event: OR of the latest two heartbeat bits."""
    return sequences.merge_liveness(signals(spark, folder, dedup=False))


def signal_clear_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, the non-raised signals between raised ones, emitted when a raise closes
    the run."""
    return sequences.marker_segments(signals(spark, folder, dedup=False))


def signal_keyed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, every signal as ``variable=value``, newest first."""
    item = F.concat(F.col("variable"), F.lit("="),
                    F.coalesce(F.col("value").cast("string"), F.lit("null")))
    return sequences.newest_first_lists(signals(spark, folder, dedup=False), ["device_id"],
                                        SIGNAL_ORDER, item, ["seq", "variable"])


def mv_power_count_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of active power over every three consecutive readings per MV device."""
    rows = _table(spark, folder, "mv_history").select("device_id", "event_time", "seq",
                                                      "active_power")
    return sequences.count_windows(rows, ["device_id"], ORDER, 3, F.sum("active_power"))


def mv_current_count_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean phase-A current over every three consecutive readings per MV device."""
    rows = _table(spark, folder, "mv_history").select("device_id", "event_time", "seq",
                                                      "a_phase_current")
    return sequences.count_windows(rows, ["device_id"], ORDER, 3, F.avg("a_phase_current"))


def lv_operations_count_window_int_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean (truncated) of the operation counter over every three consecutive
    readings per LV device."""
    rows = _table(spark, folder, "lv_history").select("device_id", "event_time", "seq",
                                                      "operation_number")
    value = F.expr("CAST(coalesce(sum(operation_number), 0) AS BIGINT) div 3")
    return sequences.count_windows(rows, ["device_id"], ORDER, 3, value)


def mv_history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One MV reading per device and collection time: the earliest-arrived copy (smallest
    seq)."""
    df = _table(spark, folder, "mv_history")
    rest = [c for c in df.columns if c not in ("device_id", "event_time")]
    out = first_by(df, ["device_id", "event_time"], ["seq"], rest)
    return out.select(*df.columns)


def signal_counts_range(spark: SparkSession, folder: str, start: str = "2024-01-01 00:00:00",
                        end: str = "2024-01-31 23:59:59") -> DataFrame:
    """Signal rows per device with event time in an inclusive range."""
    t = F.col("event_time")
    return (_table(spark, folder, "signal_history")
            .where((t >= F.to_timestamp(F.lit(start))) & (t <= F.to_timestamp(F.lit(end))))
            .groupBy("device_id").agg(F.count(F.lit(1)).alias("n")))


def readings_above_limit(spark: SparkSession, folder: str, limit: float = 440.0) -> DataFrame:
    """LV readings whose first line voltage exceeds ``limit`` (strict)."""
    return (filter_above(_table(spark, folder, "lv_history"), "phase_l1_l2_voltage", limit)
            .select("device_id", "event_time", "seq",
                    F.col("phase_l1_l2_voltage").alias("value")))


def history_range_scan(spark: SparkSession, folder: str, start: str = "2024-01-01 00:00:00",
                       end: str = "2024-04-01 00:00:00") -> DataFrame:
    """MV history in a half-open time range, projected to the phase currents."""
    return store.scan_history(spark, f"{folder.rstrip('/')}/mv_history.parquet", start, end,
                              ["device_id", "event_time", "seq", *MV_CURRENTS])


def partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per physical partition of the signal history, as a skew profile."""
    df = _table(spark, folder, "signal_history")
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("n"))


def raised_counts_month(spark: SparkSession, folder: str) -> DataFrame:
    """Raised signal rows per MV device and month (stored copies once)."""
    sig = signals(spark, folder, F.col("value") == 1)
    rows = attach(sig, devices(spark, folder, "mv"), ())
    return rows.groupBy("device_id", month_label(F.col("event_time")).alias("period")).agg(
        F.count(F.lit(1)).alias("n"))


def report_period_replace(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the monthly raised-signal report period by period, then write the first
    period again; the stored table holds every row once. Returns the stored rows."""
    target = target or scratch_path(spark, "raised-counts")
    report = raised_counts_month(spark, folder)
    store.write_report(report, target)
    first = report.agg(F.min("period")).first()[0]
    if first is not None:
        store.write_report(report.where(F.col("period") == first), target)
    return spark.read.parquet(target).select("device_id", "period", "n")
