"""Jobs that read a stored table as a stream and keep tables up to date with it.

Each run keeps its tables and its progress in a new folder below the shared checkpoint folder. A deployment
gives the functions of :mod:`switchyard.streaming.tables` folders that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.plans.shop import ORDERS_SCHEMA
from switchyard.session import scratch_path
from switchyard.sources import replica
from switchyard.sources.tables import read_table
from switchyard.streaming import paths, tables


def _run(spark: SparkSession, folder: str, table: str, root: str, handle) -> None:
    stream = tables.read_stored(spark, f"{folder.rstrip('/')}/{table}.parquet")
    tables.run_available(stream, f"{root}/progress", handle)


def signal_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The signal history as a stream stores it by date, each signal once, its files merged."""
    root = scratch_path(spark, "signal-store")
    history = tables.by_date(spark, f"{root}/signals")
    _run(spark, folder, "signal_history", root, tables.store_signals(history))
    history.compact()
    return history.read().select(F.to_date("event_time").alias("event_date"), "device_id", "event_time", "seq", "ingest_time",
                                 "variable", "value", "level")


def device_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered device with its numbers of readings and signals and their latest times."""
    root = scratch_path(spark, "device-status")
    handle, read = tables.device_status(spark, root, lambda: read_table(spark, folder, "assets"), unit="month")
    _run(spark, folder, "device_messages", root, handle)
    return read()


def message_to_mv_run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each MV device's run and down minutes by year and quarter, from raw messages."""
    root = scratch_path(spark, "run-ledger")
    handle, ledger = tables.yearly_run_ledger(spark, root, lambda: read_table(spark, folder, "assets"), unit="month")
    _run(spark, folder, "device_messages", root, handle)
    return ledger.read()


def ats_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer-switch signal with the totals of its device and variable so far."""
    root = scratch_path(spark, "switch-log")
    handle, read_log, _ = tables.switch_log(spark, root, lambda: read_table(spark, folder, "assets"), unit="month")
    _run(spark, folder, "signal_history", root, handle)
    return read_log()


def orders_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The order table after a full load and all captured changes."""
    store = replica.replica_store(spark, scratch_path(spark, "orders"), "order_id")
    replica.load(store, read_table(spark, folder, "shop_orders"), "order_id")
    changes = read_table(spark, folder, "binlog_changes").where(
        (F.col("database") == "shop") & (F.col("table_name") == "orders") & ~F.col("is_ddl"))
    replica.apply_changes(store, changes, "order_id", ORDERS_SCHEMA, "changes", 0)
    return replica.rows_now(store, "order_id", ORDERS_SCHEMA)


def purchase_paths_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase paths longer than their channel's limit, with their event-type counts."""
    root = scratch_path(spark, "purchase-paths")
    handle, read, _ = paths.purchase_paths(spark, root, lambda: read_table(spark, folder, "channel_configs"), unit="month")
    _run(spark, folder, "user_actions", root, handle)
    return read()
