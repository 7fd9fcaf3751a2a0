"""Streaming sequence jobs equal their batch jobs once every event has arrived."""

import os
import tempfile

import pyarrow.parquet as pq

from switchyard.plans import clicks, state
from switchyard.streaming import stateful
from tests.conftest import SMALL, assert_same_rows
from tests.test_streaming import _land


def _run(spark, frame, mode="append"):
    ckpt = tempfile.mkdtemp(prefix="seq-ckpt-")
    sink = []
    q = (frame.writeStream.outputMode(mode).option("checkpointLocation", ckpt)
         .trigger(availableNow=True)
         .foreachBatch(lambda df, bid: sink.extend((bid, tuple(r)) for r in df.collect())).start())
    q.awaitTermination()
    return sink


def _stream(spark, table, column, parts=3):
    src = tempfile.mkdtemp(prefix="seq-src-")
    _land(pq.read_table(os.path.join(SMALL, f"{table}.parquet")), column, src, parts)
    schema = spark.read.parquet(os.path.join(SMALL, f"{table}.parquet")).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)


def test_changelog_stream(spark):
    got = [row for _, row in _run(spark, stateful.count_changelog_stream(
        _stream(spark, "user_actions", "event_time")))]
    want = [tuple(r) for r in clicks.action_count_changelog(spark, SMALL).collect()]
    assert_same_rows(got, want)


def test_latest_readings_upsert_stream(spark):
    from switchyard.functions.metrics import MV_METRICS

    frame = stateful.latest_rows(_stream(spark, "mv_history", "event_time"), ["device_id"],
                                 ["event_time", "seq"], ["event_time", "seq", *MV_METRICS])
    final = {}
    for bid, row in sorted(_run(spark, frame, "update"), key=lambda x: x[0]):
        final[row[0]] = row
    want = [tuple(r) for r in state.mv_latest_readings(spark, SMALL).collect()]
    assert_same_rows(list(final.values()), want)


def test_tumbling_amounts_stream(spark):
    from pyspark.sql import functions as F

    actions = _stream(spark, "user_actions", "event_time").withColumn(
        "ts", F.timestamp_millis("event_time")).withWatermark("ts", "24 hours")
    frame = clicks.tumbling_amounts(actions.drop("ts"))
    got = [row for _, row in _run(spark, frame, "update")]
    final = {}
    for row in got:
        final[row[0]] = row
    want = [tuple(r) for r in clicks.action_amount_tumbling(spark, SMALL).collect()]
    assert_same_rows(list(final.values()), want)


def test_stream_sql_projection(spark):
    frame = clicks.purchase_projection(spark, _stream(spark, "user_actions", "event_time"))
    got = [row for _, row in _run(spark, frame)]
    want = [tuple(r) for r in clicks.purchase_actions_stream_sql(spark, SMALL).collect()]
    assert_same_rows(got, want)
