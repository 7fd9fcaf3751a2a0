"""History, report, snapshot and cell storage: pruning, replacement and idempotence."""

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from switchyard.plans import shop, state
from switchyard.sources import cells, files, history, topics
from tests.conftest import SMALL


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_history_append_prunes_event_date_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "mv_history")
    rows = spark.read.parquet(os.path.join(SMALL, "mv_history.parquet")).drop("ingest_time")
    history.append_history(rows, path)
    scan = history.scan_history(spark, path, "2024-01-01 00:00:00", "2024-04-01 00:00:00",
                                ["device_id", "event_time", "seq"])
    assert "PartitionFilters: [isnotnull(event_date" in _plan(scan)
    want = rows.where((F.col("event_time") >= "2024-01-01") & (F.col("event_time") < "2024-04-01"))
    assert scan.count() == want.count()


def test_rewriting_a_period_replaces_it(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="report-"), "raised")
    first = state.report_period_replace(spark, SMALL, target).count()
    again = state.report_period_replace(spark, SMALL, target).count()
    assert first == again == state.raised_counts_month(spark, SMALL).count()


def test_snapshot_replaces_whatever_was_there(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="snapshot-"), "mv_current")
    stale = spark.read.parquet(os.path.join(SMALL, "mv_history.parquet")).drop("ingest_time")
    history.sync_snapshot(stale, target)
    synced = state.current_state_snapshot_sync(spark, SMALL, target)
    assert synced.count() == state.mv_latest_readings(spark, SMALL).count()


def test_cell_writes_are_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cells-"), "cells")
    applied = shop.cdc_apply_cells(spark, SMALL)
    cells.write_cells(applied, path)
    cells.write_cells(applied, path)
    assert spark.read.parquet(path).count() == applied.count()


def test_full_pull_round_trips_through_cells(spark):
    rebuilt = shop.cells_scan_rebuild(spark, SMALL)
    orders = spark.read.parquet(os.path.join(SMALL, "shop_orders.parquet"))
    assert rebuilt.exceptAll(orders).count() == 0 and orders.exceptAll(rebuilt).count() == 0


def test_comma_lines_to_typed_columns(spark):
    # made-up order lines for the test, one with a field that is not a number
    lines = spark.createDataFrame([("1,7,2,10.5",), ("2,x,1,3",)], "line string")
    schema = "order_id long, user_id long, status int, price double"
    from pyspark.sql.types import _parse_datatype_string

    df = files.lines_to_table(lines, _parse_datatype_string(schema))
    assert [tuple(r) for r in df.orderBy("order_id").collect()] == [(1, 7, 2, 10.5), (2, None, 1, 3.0)]


def test_messages_keep_nulls_and_keys(spark):
    assets = spark.read.parquet(os.path.join(SMALL, "assets.parquet"))
    msgs = topics.to_messages(assets, "device_id", ["device_id", "asset_type", "parent_id"])
    row = msgs.where(F.col("value").contains('"parent_id":null')).first()
    assert row is not None and row["key"] in row["value"]


def test_cell_scan_limited_to_a_key_range(spark):
    from switchyard.plans.shop import ORDERS_SCHEMA

    cells_df = shop.orders_full_pull_cells(spark, SMALL)
    part = cells.scan_cells(cells_df, "f", ORDERS_SCHEMA, "order_id", key_range=("1", "2"))
    ids = [r["order_id"] for r in part.collect()]
    assert ids and all("1" <= str(i) < "2" for i in ids)
    orders = spark.read.parquet(os.path.join(SMALL, "shop_orders.parquet"))
    # the text range ["1", "2") holds exactly the keys whose text starts with "1"
    assert len(ids) == orders.where(F.col("order_id").cast("string").startswith("1")).count()


def test_published_messages_round_trip_as_json_lines(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="topic-"), "assets")
    assets = spark.read.parquet(os.path.join(SMALL, "assets.parquet"))
    topics.publish_files(topics.to_messages(assets, "device_id", ["device_id", "model"]), path)
    back = spark.read.json(path)
    assert back.count() == assets.count()
    assert {r["key"] for r in back.collect()} == {r["device_id"] for r in assets.collect()}
