"""Results that depend on the order of rows, kept from streams: rows that come days late, repeatedly and again
after a restart give what the batch jobs give."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from switchyard.operators import ledgers
from switchyard.operators.ordered import SLICE, slice_of
from switchyard.operators.scoring import live_health_score, live_scores_of, score_slices
from switchyard.plans import clicks, state
from switchyard.plans.common import devices, signals
from switchyard.session import scratch_path
from switchyard.streaming import tables
from tests.conftest import SMALL, assert_same_rows, rows_of_spark
from tests.test_table_streams import in_any_order

ORDER = ["event_time", "seq"]


def _months(spark, root):
    handle, kept = tables.keep_by_date(spark, root, ledgers.run_ledger_month)
    return handle, kept.read


def _amounts(spark, root):
    handle, kept = tables.keep_by_date(spark, root, clicks.tumbling_amounts, (), F.timestamp_millis("event_time"),
                                       "window_start")
    return handle, kept.read


def _faults(variable, kind):
    return lambda spark, root: tables.keep_fault_ledger(spark, root, lambda: devices(spark, SMALL, kind), variable, "2023-01", "2025-06")


def _ordered(rule):
    return lambda spark, root: tables.keep_in_order(spark, root, rule(), unit="month")


def test_live_scores_of_signals_in_any_order(spark):
    handle, read = tables.keep_live_scores(spark, scratch_path(spark, "scores-kept"), unit="month")
    assert read() is None
    in_any_order(signals(spark, SMALL, dedup=False), handle)
    assert_same_rows(rows_of_spark(read()), rows_of_spark(state.live_health_score(spark, SMALL)))


def test_a_very_late_raise_corrects_the_live_score(spark):
    """Made-up signals: the first raise of the device arrives last, days behind the others."""
    handle, read = tables.keep_live_scores(spark, scratch_path(spark, "late-raise"))
    columns = "device_id string, event_time timestamp, seq long, variable string, value int, level int"

    def give(number, *rows):
        handle(spark.createDataFrame([("d", datetime(2024, 3, day), seq, "v", value, level) for day, seq, value, level in rows],
                                     columns), number)

    give(0, (9, 5, 1, 3), (10, 6, 0, 3))
    for_two_rows = read().collect()
    give(1, (2, 1, 1, 1))
    rows = [(2, 1, 1, 1), (9, 5, 1, 3), (10, 6, 0, 3)]
    whole = spark.createDataFrame([("d", datetime(2024, 3, day), seq, "v", value, level) for day, seq, value, level in rows], columns)
    want = live_health_score(whole, ["device_id"], ["event_time", "seq", "variable"]).collect()
    assert read().collect() == want != for_two_rows
    assert want[0]["worst_level"] == 1


@pytest.mark.parametrize("levels,raised,expected", [
    ([3, 2, 3, 2, 1, 3, 3], [1, 1, 1, 1, 1, 0, 0], (110, 1)),
    ([2, 1], [0, 1], (60, 1)),
])
def test_live_score_examples(spark, levels, raised, expected):
    """Made-up signals of one device, an hour apart or a day apart."""
    for step in (timedelta(hours=1), timedelta(days=1)):
        rows = spark.createDataFrame(
            [("d", datetime(2024, 3, 1) + step * n, n, "v", value, level) for n, (level, value) in enumerate(zip(levels, raised))],
            "device_id string, event_time timestamp, seq long, variable string, value int, level int")
        order = ["event_time", "seq", "variable"]
        slices = score_slices(rows.withColumn(SLICE, slice_of(F.col("event_time"))), ["device_id"], order)
        for scores in (live_health_score(rows, ["device_id"], order), live_scores_of(slices, ["device_id"])):
            assert [(r["score"], r["worst_level"]) for r in scores.collect()] == [expected]
