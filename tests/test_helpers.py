"""Period assignment, relational helpers, stream-side helpers and token splitting on rows
built here (all made up for the tests)."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.functions.periods import assign_period
from switchyard.operators import relational as rel
from switchyard.plans import text
from switchyard.streaming import sources


def _times(spark, stamps):
    return spark.createDataFrame([(dt.datetime.fromisoformat(s),) for s in stamps],
                                 "event_time timestamp")


def test_periods_and_last_complete_period(spark):
    df = _times(spark, ["2024-03-31 23:59:59", "2024-04-01 00:00:00", "2024-05-05 07:00:00"])
    labels = [r["period"] for r in assign_period(df, "quarter").orderBy("event_time").collect()]
    assert labels == ["2024-1", "2024-2", "2024-2"]
    kept = assign_period(df, "quarter", as_of="2024-07-02 00:00:00").collect()
    assert sorted(r["period"] for r in kept) == ["2024-2", "2024-2"]
    buckets = assign_period(df, "8h").orderBy("event_time").collect()
    assert buckets[2]["period"] == "2024-05-05 07:59:59"
    last8 = assign_period(df, "8h", as_of="2024-05-05 09:00:00").collect()
    assert [r["period"] for r in last8] == ["2024-05-05 07:59:59"]


def test_outer_joins_fill_and_keep_unmatched(spark):
    left = spark.createDataFrame([(1, 1), (2, 2), (3, 4), (4, None)], "id int, k int")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, name string")
    assert rel.join_inner(left, right, "k").count() == 2
    lj = {r["id"]: r["name"] for r in rel.join_left(left, right, "k", ["name"]).collect()}
    assert lj == {1: "a", 2: "b", 3: "null", 4: "null"}
    assert rel.join_right(left, right, "k").count() == 3
    full = rel.join_full(left, right, "k", ["name"]).collect()
    assert len(full) == 5 and {r["k"] for r in full if r["id"] is None} == {3}


def test_distinct_by_keeps_the_first_in_order(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early"), ("b", 5, "only")],
                               "k string, t int, v string")
    out = {r["k"]: r["v"] for r in rel.distinct_by(df, ["k"], ["t"]).collect()}
    assert out == {"a": "early", "b": "only"}


def test_java_style_split_keeps_leading_and_inner_empty_tokens(spark):
    lines = spark.createDataFrame([(" A  b ",), ("",)], "line string")
    kept = [r["word"] for r in text.words_of(lines, keep_empty=True).collect()]
    assert kept == ["", "a", "", "b", ""]
    assert [r["word"] for r in text.words_of(lines).collect()] == ["a", "b"]


def test_json_stream_with_declared_schema_and_stream_sql(spark):
    src = tempfile.mkdtemp(prefix="json-stream-")
    with open(os.path.join(src, "a.json"), "w") as fh:
        fh.write(json.dumps({"user_id": "u1", "channel": "APP", "event_type": "PURCHASE",
                             "event_time": 1000}) + "\n")
        fh.write(json.dumps({"user_id": "u2", "event_type": "VIEW_PRODUCT"}) + "\n")
        fh.write("not json\n")
    schema = T.StructType([T.StructField("user_id", T.StringType()),
                           T.StructField("channel", T.StringType()),
                           T.StructField("event_type", T.StringType()),
                           T.StructField("event_time", T.LongType())])
    stream = sources.with_event_time(sources.read_json_stream(spark, src, schema), "event_time",
                                     "24 hours", millis=True)
    out = sources.stream_sql(spark, "SELECT user_id, channel FROM {s} WHERE event_type = 'PURCHASE'",
                             s=stream)
    sink = []
    q = (out.writeStream.trigger(availableNow=True)
         .option("checkpointLocation", tempfile.mkdtemp(prefix="json-ckpt-"))
         .foreachBatch(lambda df, bid: sink.extend(tuple(r) for r in df.collect())).start())
    q.awaitTermination()
    assert sink == [("u1", "APP")]


def test_word_count_reports_lines_read_in_the_same_pass(spark):
    from tests.conftest import SMALL, duck

    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    counts, observation = text.word_count_with_lines(docs)
    counts.write.format("noop").mode("overwrite").save()
    want = duck(SMALL).execute(
        "SELECT count(*) FROM (SELECT unnest(string_split(text, chr(10))) FROM documents "
        "WHERE text IS NOT NULL)").fetchall()[0][0]
    assert observation.get["lines"] == want
