"""Delimited files written by batch jobs and streams."""

import csv
import glob
import os
import tempfile

from switchyard.plans import text
from switchyard.sources import files
from tests.conftest import SMALL
from tests.test_streaming_sequences import _stream


def test_word_counts_written_as_delimited_text(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="words-out-"), "counts")
    counts = text.word_count(spark, SMALL)
    text.write_word_counts(counts, path)
    back = spark.read.schema("word string, n long").csv(path)
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0


def test_delimited_stream_sink(spark):
    work = tempfile.mkdtemp(prefix="csv-stream-")
    stream = _stream(spark, "user_actions", "event_time").select("user_id", "channel", "event_time")
    q = files.write_delimited_stream(stream, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    q.processAllAvailable()
    q.stop()
    rows = []
    for f in glob.glob(os.path.join(work, "out", "*.csv")):
        with open(f, newline="") as fh:
            rows.extend(csv.reader(fh))
    assert len(rows) == spark.read.parquet(os.path.join(SMALL, "user_actions.parquet")).count()
