"""Streaming device ingest: the raw topic to dead letters, histories and current state.

Each micro-batch is parsed once (cached for the batch), dead letters are split off, valid
messages are enriched with the asset register (re-read per batch, so register changes apply
to later messages), routed by kind and written as:

* ``dead_letters``, ``mv_history``, ``tx_history``, ``lv_history``, ``ats_log`` and
  ``signal_history`` (derived LV threshold alarms included), partitioned by event date;
* ``mv_current``, ``tx_current``, ``lv_current``, ``ats_current`` and ``signal_current``:
  the latest row per key within the batch. The current state is the latest row per key over
  all batches (:func:`current_state`).

Every output of batch ``N`` goes to ``.../batch=N`` with overwrite, so a batch replayed after
a failure replaces its own rows: the sink is idempotent and the checkpoint gives exactly-once
results across restarts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchyard.functions.metrics import ATS_METRICS, LV_METRICS, MV_METRICS, TX_METRICS
from switchyard.operators import widen
from switchyard.operators.alarms import derive_alarms
from switchyard.operators.latest import latest_by
from switchyard.sources import messages

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def read_topic_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of stored topic rows from Parquet files landing in ``path``."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_topic_kafka(spark: SparkSession, servers: str, topic: str, start: str = "earliest") -> DataFrame:
    """Stream of topic rows from Kafka (needs the Kafka connector on the classpath). A first run begins at
    ``start``, with the messages that the topic holds already; later ones go on from their checkpoint."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", start).load())
    return raw.select(F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"),
                      F.col("timestamp").alias("received_at"),
                      F.col("value").cast("string").alias("payload"))


def _write(df: DataFrame, root: str, name: str, batch_id: int, by_date: bool = True) -> None:
    path = f"{root}/{name}/batch={batch_id}"
    if by_date:
        (df.withColumn("event_date", F.to_date("event_time"))
         .write.mode("overwrite").partitionBy("event_date").parquet(path))
    else:
        df.write.mode("overwrite").parquet(path)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, assets_path: str,
                  out: str, parallel_writes: int = 8) -> None:
    """Ingest one micro-batch of topic rows into the tables under ``out``.

    The batch is parsed and enriched once (cached); its thirteen outputs are independent
    writes and run as concurrent jobs, so a short batch costs about one write, not thirteen
    in a row. Any failed write fails the batch, which the stream then retries."""
    parsed = messages.parse_envelopes(batch).persist()
    enriched = messages.enrich(parsed, spark.read.parquet(assets_path)).persist()
    try:
        stamp = F.current_timestamp()
        readings, signals = messages.route_by_kind(enriched)
        mv = widen.widen_mv(readings).withColumn("ingest_time", stamp)
        lv = widen.widen_lv(readings).withColumn("ingest_time", stamp)
        tx = widen.widen_tx(readings).withColumn("ingest_time", stamp)
        ats = widen.widen_ats(readings).withColumn("ingest_time", stamp)
        sig = widen.classify_signals(signals)
        alarms = derive_alarms(lv.where(F.col("cabinet").isNotNull()))
        all_signals = sig.unionByName(alarms).withColumn("ingest_time", stamp)
        order = ["event_time", "seq"]
        outputs = [
            (messages.dead_letters(parsed).withColumn("ingest_time", stamp), "dead_letters", False),
            (mv, "mv_history", True), (tx, "tx_history", True), (lv, "lv_history", True),
            (ats, "ats_log", True), (all_signals, "signal_history", True),
            (latest_by(mv, ["device_id"], order, ["event_time", "seq", *MV_METRICS]),
             "mv_current", False),
            (latest_by(lv, ["device_id"], order, ["event_time", "seq", *LV_METRICS]),
             "lv_current", False),
            (latest_by(tx, ["device_id"], order, ["event_time", "seq", *TX_METRICS]),
             "tx_current", False),
            (latest_by(ats, ["device_id"], order, ["event_time", "seq", *ATS_METRICS]),
             "ats_current", False),
            (latest_by(all_signals, ["device_id", "variable"], order,
                       ["value", "level", "event_time", "seq"]), "signal_current", False),
        ]
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            jobs = [pool.submit(_write, df, out, name, batch_id, by_date)
                    for df, name, by_date in outputs]
            for job in jobs:
                job.result()
    finally:
        enriched.unpersist()
        parsed.unpersist()


def start_ingest(spark: SparkSession, topic: DataFrame, assets_path: str, out: str,
                 checkpoint: str, available_now: bool = False,
                 interval: str = "5 seconds") -> StreamingQuery:
    """Start the ingest query on a stream of topic rows."""
    writer = (topic.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(spark, df, bid, assets_path, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def read_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """All rows of one ingest output table (every batch)."""
    df = spark.read.parquet(f"{out}/{name}")
    return df.drop("batch", "event_date")


def current_state(spark: SparkSession, out: str, name: str, keys: list[str]) -> DataFrame:
    """The latest row per key over every batch of a current-state output."""
    df = read_output(spark, out, name)
    return latest_by(df, keys, ["event_time", "seq"], [c for c in df.columns if c not in keys])
