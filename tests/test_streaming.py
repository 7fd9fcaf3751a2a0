"""Streaming forms agree with the batch jobs, across micro-batches and checkpoint restarts.

Inputs are the stored tables cut into a few Parquet files that land one per micro-batch.
"""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from switchyard.functions.metrics import MV_METRICS
from switchyard.operators import scoring
from switchyard.plans import ingest, text
from switchyard.streaming import ingest as stream_ingest
from switchyard.streaming import stateful
from tests.conftest import SMALL, assert_same_rows


def _land(table, column, folder, parts, start=0, stop=None):
    """Cut ``table`` into ``parts`` files by ranges of ``column`` and land files
    ``start..stop-1`` in ``folder``."""
    values = sorted(set(table.column(column).to_pylist()))
    edges = [values[len(values) * i // parts] for i in range(parts)] + [None]
    for i in range(start, parts if stop is None else stop):
        mask = pc.greater_equal(table.column(column), edges[i])
        if edges[i + 1] is not None:
            mask = pc.and_(mask, pc.less(table.column(column), edges[i + 1]))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        # files are picked up in modification-time order: give each its own second
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def test_ingest_stream_equals_batch_across_restart(spark):
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    src, out, ckpt = (os.path.join(work, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    topic = pq.read_table(os.path.join(SMALL, "device_messages.parquet"))
    assets = os.path.join(SMALL, "assets.parquet")
    parts = 3
    # first run: all files but the last
    _land(topic, "topic_offset", src, parts, stop=parts - 1)
    q = stream_ingest.start_ingest(spark, stream_ingest.read_topic_files(spark, src, 1), assets,
                                   out, ckpt, available_now=True)
    q.awaitTermination()
    # restart on the same checkpoint after the last file lands
    _land(topic, "topic_offset", src, parts, start=parts - 1)
    q = stream_ingest.start_ingest(spark, stream_ingest.read_topic_files(spark, src, 1), assets,
                                   out, ckpt, available_now=True)
    q.awaitTermination()

    got = stream_ingest.read_output(spark, out, "mv_history").select("device_id", "seq", *MV_METRICS)
    want = ingest.mv_reading_ingest(spark, SMALL).select("device_id", "seq", *MV_METRICS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])

    got = stream_ingest.read_output(spark, out, "dead_letters").select(
        "topic_partition", "topic_offset", "content")
    want = ingest.device_dead_letters(spark, SMALL).select("topic_partition", "topic_offset",
                                                           "content")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])

    cols = ["device_id", "event_time", "seq", "variable", "value", "level"]
    got = stream_ingest.read_output(spark, out, "signal_history").select(*cols).where("variable is not null")
    sig = ingest.signal_ingest(spark, SMALL).where("variable is not null")
    assert sig.subtract(got).count() == 0
    extra = {r["variable"] for r in got.subtract(sig).select("variable").distinct().collect()}
    assert extra <= {"OverCurrent", "SlightOverCurrent", "UnderCurrent", "OverVoltage",
                     "SlightOverVoltage", "SlightUnderVoltage", "UnderVoltage", "ContactWear",
                     "ContactWear90", "OperationNumber500", "OperationNumber100", "RunVoltage690"}

    cur = stream_ingest.current_state(spark, out, "mv_current", ["device_id"]).select(
        "device_id", "event_time", *MV_METRICS)
    want = ingest.message_to_mv_latest_readings(spark, SMALL)
    assert_same_rows([tuple(r) for r in cur.collect()], [tuple(r) for r in want.collect()])


def test_fold_matches_batch_operator_on_made_up_rows(spark):
    # made-up signal rows for the test: one device, the documented example sequence
    rows = [("d", i, lv, 1 if r else 0) for i, (lv, r) in
            enumerate(zip([3, 2, 3, 2, 1, 3, 3], [1, 1, 1, 1, 1, 0, 0]))]
    df = spark.createDataFrame(rows, "device_id string, seq long, level int, value int")
    df = df.selectExpr("device_id", "timestamp_seconds(seq * 60) AS event_time", "seq",
                       "'X' AS variable", "value", "level")
    out = scoring.live_health_score(df, ["device_id"], ["event_time", "seq", "variable"]).first()
    assert (out["score"], out["worst_level"]) == (110, 1)


def test_running_word_count_stream_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="words-stream-")
    src, ckpt = os.path.join(work, "src"), os.path.join(work, "ckpt")
    os.makedirs(src)
    docs = pq.read_table(os.path.join(SMALL, "documents.parquet"))
    _land(docs, "doc_id", src, 3)
    schema = spark.read.parquet(os.path.join(SMALL, "documents.parquet")).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    words = text.words_of(text.lines_of(stream))
    sink = []
    q = (stateful.running_word_counts(words).writeStream.outputMode("append")
         .option("checkpointLocation", ckpt).trigger(availableNow=True)
         .foreachBatch(lambda df, bid: sink.extend(tuple(r) for r in df.collect())).start())
    q.awaitTermination()
    want = [tuple(r) for r in text.running_word_count(spark, SMALL).collect()]
    assert_same_rows(sink, want)
