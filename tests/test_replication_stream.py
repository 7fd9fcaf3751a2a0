"""Change capture as a stream equals the batch job; appended list entries read back as the
batch lists, with and without a length cap."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from switchyard.operators import sequences
from switchyard.plans import shop, state
from switchyard.streaming import replication
from tests.conftest import SMALL, assert_same_rows
from tests.test_streaming import _land


def test_replication_stream_equals_batch_apply(spark):
    work = tempfile.mkdtemp(prefix="cdc-stream-")
    src, out, ckpt = (os.path.join(work, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    _land(pq.read_table(os.path.join(SMALL, "binlog_changes.parquet")), "change_id", src, 3)
    schema = spark.read.parquet(os.path.join(SMALL, "binlog_changes.parquet")).schema
    changes = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = replication.start_replication(spark, changes, os.path.join(SMALL, "sync_flows.parquet"),
                                      out, ckpt, available_now=True)
    q.awaitTermination()
    got = [tuple(r) for r in replication.current_cells(spark, out).collect()]
    want = [tuple(r) for r in shop.cdc_apply_cells(spark, SMALL).collect()]
    assert_same_rows(got, want)


def _entries(spark):
    sig = spark.read.parquet(os.path.join(SMALL, "signal_history.parquet"))
    item = F.concat(F.col("variable"), F.lit("="), F.coalesce(F.col("value").cast("string"),
                                                              F.lit("null")))
    return sequences.list_entries(sig, ["device_id"], ["event_time", "seq", "variable"], item)


def test_appended_entries_read_back_as_lists(spark):
    got = {r["device_id"]: r["items"] for r in sequences.read_lists(
        _entries(spark), ["device_id"], ["event_time", "seq", "variable"]).collect()}
    want = {r["device_id"]: r["items"] for r in state.signal_keyed_lists(spark, SMALL).collect()}
    assert got == want


def test_capped_lists_keep_the_newest(spark):
    full = {r["device_id"]: r["items"] for r in state.signal_keyed_lists(spark, SMALL).collect()}
    got = {r["device_id"]: r["items"] for r in sequences.read_lists(
        _entries(spark), ["device_id"], ["event_time", "seq", "variable"], cap=5).collect()}
    assert got == {k: v[:5] for k, v in full.items()}
