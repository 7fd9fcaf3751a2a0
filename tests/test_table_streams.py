"""Jobs that keep stored tables up to date: equal to the reference SQL in one batch, and in many batches
whose rows come in any order, repeatedly and again after a restart."""

import os

import pytest
from pyspark.sql import functions as F

from switchyard.plans import streams, streams_sql
from switchyard.session import scratch_path
from switchyard.streaming import paths, tables
from tests.conftest import SMALL, assert_same_rows, check_against_sql, duck, rows_of_spark

JOBS = ("signal_store_compaction", "device_status_stream", "message_to_mv_run_ledger", "ats_event_log", "purchase_paths_stream")


@pytest.mark.parametrize("name", JOBS)
def test_one_batch_equals_sql(spark, name):
    check_against_sql(spark, getattr(streams, name), getattr(streams_sql, f"{name.upper()}_SQL"), SMALL)


def _table(spark, name):
    return spark.read.parquet(os.path.join(SMALL, f"{name}.parquet"))


def in_any_order(rows, handle, batches=3, copies=True):
    """Give the rows in random batches; the first comes again, as after a restart, and with ``copies`` a third
    of its rows once more with the last."""
    dealt = rows.withColumn("_batch", F.pmod(F.xxhash64(*rows.columns), F.lit(batches))).persist()
    for number in [0, 0, *range(1, batches)]:
        rows = dealt.where(F.col("_batch") == number).drop("_batch")
        if copies and number == batches - 1:
            rows = rows.unionByName(dealt.where(F.col("_batch") == 0).drop("_batch").where("pmod(xxhash64(*), 3) = 0"))
        handle(rows, number)
    dealt.unpersist()


@pytest.mark.parametrize("name", ["device_status_stream", "message_to_mv_run_ledger", "ats_event_log", "purchase_paths_stream"])
def test_late_and_repeated_rows_change_nothing(spark, name):
    root = scratch_path(spark, "any-order")
    assets, configs = (lambda: _table(spark, "assets")), (lambda: _table(spark, "channel_configs"))
    if name == "device_status_stream":
        handle, read = tables.device_status(spark, root, assets, unit="month")
    elif name == "message_to_mv_run_ledger":
        handle, ledger = tables.yearly_run_ledger(spark, root, assets, unit="month")
        read = ledger.read
    elif name == "ats_event_log":
        handle, read, totals = tables.switch_log(spark, root, assets, unit="month")
    else:
        handle, read, published = paths.purchase_paths(spark, root, configs, unit="month")
    source = {"ats_event_log": "signal_history", "purchase_paths_stream": "user_actions"}.get(name, "device_messages")
    in_any_order(_table(spark, source), handle)
    want = duck(SMALL).execute(getattr(streams_sql, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(rows_of_spark(read()), want)
    if name == "ats_event_log":
        last = {}
        for r in sorted(want, key=lambda r: (r[2], r[3])):
            last[r[:2]] = r[:2] + r[5:]
        assert_same_rows(rows_of_spark(totals()), list(last.values()))
    if name == "purchase_paths_stream":
        messages = published.read()
        assert messages.count() == messages.distinct().count() > 0
