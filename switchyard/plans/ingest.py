"""Device ingest: from the raw topic to typed, enriched readings and signals.

One stateless plan validates each message, dead-letters the rest, joins the asset register
(broadcast after a size check), routes readings and signals, pivots the parameter lists into
wide rows and classifies signals. Derived LV threshold alarms are ordinary signals. The same
functions run inside the streaming pipeline (:mod:`switchyard.streaming.ingest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.metrics import MV_METRICS
from switchyard.operators import widen
from switchyard.operators.alarms import derive_alarms
from switchyard.operators.latest import first_by, latest_by
from switchyard.operators.scoring import health_score
from switchyard.operators.scoring import live_health_score as fold_health
from switchyard.plans.common import attach, devices
from switchyard.session import cut_lineage
from switchyard.sources import messages
from switchyard.sources.tables import read_table

SIGNAL_ORDER = ("event_time", "seq", "variable")


def parsed_topic(spark: SparkSession, folder: str) -> DataFrame:
    return messages.parse_envelopes(read_table(spark, folder, "device_messages"))


def enriched_topic(spark: SparkSession, folder: str) -> DataFrame:
    return messages.enrich(parsed_topic(spark, folder), read_table(spark, folder, "assets"))


def device_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages of known devices, typed and enriched with their asset attributes."""
    return messages.ingest_rows(enriched_topic(spark, folder))


def device_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that fails validation, verbatim."""
    return messages.dead_letters(parsed_topic(spark, folder))


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return messages.route_by_kind(enriched_topic(spark, folder))[0]


def _signals(spark: SparkSession, folder: str) -> DataFrame:
    return messages.route_by_kind(enriched_topic(spark, folder))[1]


def mv_reading_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """MV reading messages as wide rows of 44 metrics."""
    return widen.widen_mv(_readings(spark, folder))


def tx_reading_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Transformer reading messages as rows of four winding temperatures."""
    return widen.widen_tx(_readings(spark, folder))


def lv_reading_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """LV cabinet reading messages as wide rows of 11 metrics with the cabinet kind."""
    return widen.widen_lv(_readings(spark, folder))


def ats_reading_log(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer-switch readings: three voltages and three currents per message."""
    return widen.widen_ats(_readings(spark, folder))


def signal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Signal messages as classified signal rows with their alarm level."""
    return widen.classify_signals(_signals(spark, folder))


def message_to_mv_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """From raw messages to the current wide reading of every MV device."""
    wide = mv_reading_ingest(spark, folder)
    latest = latest_by(wide, ["device_id"], ["event_time", "seq"], ["event_time", *MV_METRICS])
    return latest


def message_to_mv_health_month(spark: SparkSession, folder: str) -> DataFrame:
    """From raw messages to each MV device's monthly health score. Scores depend only on
    the set of raised levels, so redelivered messages change nothing."""
    sig = signal_ingest(spark, folder)
    rows = attach(sig, devices(spark, folder, "mv"), ()).withColumn(
        "period", F.date_format("event_time", "yyyy-MM"))
    return health_score(rows, ["device_id", "period"])


def message_to_live_health_score(spark: SparkSession, folder: str) -> DataFrame:
    """From raw messages to each device's live health score and worst level. A payload
    delivered again at a later offset counts once (its first delivery): signal messages are
    keyed by a SHA-256 of their payload, so only small rows cross the de-duplicating
    shuffle."""
    topic = read_table(spark, folder, "device_messages").withColumn(
        "_payload_key", F.sha2(F.col("payload"), 256))
    enriched = messages.enrich(messages.parse_envelopes(topic), read_table(spark, folder, "assets"))
    yx = messages.route_by_kind(enriched)[1].select(
        "_payload_key", "topic_partition", "topic_offset", "device_id", "event_time", "params")
    first = first_by(yx, ["_payload_key"], ["topic_partition", "topic_offset"])
    sig = cut_lineage(widen.classify_signals(first))
    return fold_health(sig, ["device_id"], SIGNAL_ORDER).select("device_id", "score",
                                                                "worst_level")


def _lv_readings_with_assets(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "lv_history").dropDuplicates(["device_id", "seq"])
    return attach(rows, devices(spark, folder, "lv"), ("asset_type", "rating"))


def lv_threshold_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold alarms derived from LV readings, as raised signals."""
    return derive_alarms(_lv_readings_with_assets(spark, folder))


def lv_alarm_live_score(spark: SparkSession, folder: str) -> DataFrame:
    """Live health score of LV devices over their stored signals together with the alarms
    derived from their readings."""
    lv = devices(spark, folder, "lv")
    stored = attach(read_table(spark, folder, "signal_history").select(
        "device_id", "event_time", "seq", "variable", "value", "level"), lv, ())
    derived = derive_alarms(_lv_readings_with_assets(spark, folder))
    return score_with_alarms(stored, derived)


def score_with_alarms(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Live health score over stored signals and derived alarms. The two number their rows
    separately, so a row is known by where it comes from too."""
    rows = stored.withColumn("derived", F.lit(False)).unionByName(derived.withColumn("derived", F.lit(True)))
    return fold_health(cut_lineage(rows), ["device_id"], (*SIGNAL_ORDER, "derived"), ("seq", "variable", "derived"))


def asset_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's id, type and model as a JSON message keyed by device id (nulls written
    as JSON null, the model as stored)."""
    assets = read_table(spark, folder, "assets")
    value = F.to_json(F.struct("device_id", "asset_type", "model"),
                      {"ignoreNullFields": "false"})
    return assets.select(F.col("device_id").alias("key"), value.alias("value"))


def ats_current_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Current transfer-switch reading per device: the logged reading with the greatest
    (collection time, offset); a late message never replaces a newer one."""
    log = ats_reading_log(spark, folder)
    return latest_by(log, ["device_id"], ["event_time", "seq"],
                     [c for c in log.columns if c != "device_id"])
