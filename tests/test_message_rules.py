"""Odd payloads, values and sizes that message and signal jobs must tell apart (all made up)."""

import pytest

from switchyard.operators.dims import bounded_broadcast
from switchyard.operators.sequences import marker_segments
from switchyard.operators.widen import metric_value
from switchyard.plans.ingest import score_with_alarms
from switchyard.sources.messages import parse_envelopes

GOOD = '{"IEDName": "d", "CKType": "YC", "ColTime": "2024-01-01 00:00:00", "IEDParam": [%s]}'
ENTRY = '{"VariableName": "P", "Value": "7"}'


def _parsed(spark, payload):
    return parse_envelopes(spark.createDataFrame([(payload,)], "payload string")).first()


@pytest.mark.parametrize("payload,valid", [
    (GOOD % ENTRY, True),
    (" " + GOOD % "" + "\n", True),
    (GOOD % ENTRY + GOOD % ENTRY, False),
    (GOOD % ENTRY + "," + GOOD % ENTRY, False),
    (GOOD % ENTRY + " rest}", False),
    (GOOD % ENTRY + '] junk [{"b": 1}', False),
    ((GOOD % ENTRY).replace('"7"', "01"), False),
    ((GOOD % ENTRY).replace('"', "'"), False),
    ("[" + GOOD % ENTRY + "]", False),
    ("{}", False), ("", False), (None, False),
])
def test_a_message_is_one_json_object(spark, payload, valid):
    assert _parsed(spark, payload)["is_valid"] is valid


def test_numbers_stay_as_written(spark):
    numbers = ["1.50", "1e3", "-0.0", "12345678901234567890", "7"]
    entries = ", ".join(f'{{"VariableName": "a, 1: \\"2", "Value":{n}}}' for n in numbers)
    assert [tuple(p) for p in _parsed(spark, GOOD % entries)["params"]] == [('a, 1: "2', n) for n in numbers]


def test_an_odd_entry_leaves_the_others(spark):
    params = _parsed(spark, GOOD % f"{ENTRY}, 5, {ENTRY}")["params"]
    assert [tuple(p) for p in params] == [("P", "7"), (None, None), ("P", "7")]


def test_metrics_are_finite_numbers(spark):
    texts = ["1.5", " 2 ", "-3e2", "NaN", "Infinity", "-inf", "12d", "1f", "1e999", "", None]
    rows = spark.createDataFrame([([("P", t)],) for t in texts],
                                 "params array<struct<variable string, value string>>")
    got = [r[0] for r in rows.select(metric_value(rows["params"], "P", None)).collect()]
    assert got == [1.5, 2.0, -300.0] + [None] * 8


def test_a_grown_table_is_no_longer_broadcast(spark, tmp_path):
    path = str(tmp_path / "dim")
    spark.range(1).write.parquet(path)

    def hinted():
        return "hint" in bounded_broadcast(spark.read.parquet(path), 2)._jdf.queryExecution().logical().toString().lower()

    assert hinted()
    spark.range(100).write.mode("append").parquet(path)
    assert not hinted()


def test_equal_numbers_of_signals_and_alarms_are_no_copies(spark):
    schema = "device_id string, event_time timestamp, seq long, variable string, value int, level int"
    row = spark.sql("SELECT 'd', timestamp'2024-01-01', 1L, 'OverVoltage', 1, 2").toDF(*[
        c.split()[0] for c in schema.split(", ")])
    once = score_with_alarms(row, row.limit(0)).first()["score"]
    assert score_with_alarms(row, row).first()["score"] < once


def test_segments_collect_no_open_tail(spark):
    rows = spark.createDataFrame([("a", 1, "x", 0), ("a", 2, "y", 1), ("a", 3, "z", 0), ("b", 4, "x", 0)],
                                 "device_id string, seq long, variable string, value int")
    rows = rows.selectExpr("*", "timestamp_seconds(seq) AS event_time")
    assert [(r["device_id"], r["marker_seq"], r["items"]) for r in marker_segments(rows).collect()] == [("a", 2, "x")]
