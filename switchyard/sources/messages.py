"""The raw device topic: validation, typing, dead letters, asset enrichment and routing.

A message is a JSON object ``{"IEDName", "CKType", "ColTime", "IEDParam": [{"VariableName",
"Value"}, ...]}``. Devices send the keys in other cases too (``iedName``), numbers quoted or
not, so the object is read as ``map<string,string>`` and keys are matched ignoring case.
A message is valid when its trimmed payload is one JSON object with a non-empty device name,
a kind, and a collection time ``yyyy-MM-dd HH:mm:ss`` that is a real UTC instant. Everything
else is a dead letter, kept verbatim.

All functions are stateless column logic, so they serve batch reads of the topic table and
streaming reads alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators.dims import bounded_broadcast

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
JSON_RULES = {"allowSingleQuotes": "false"}
# Asset attributes copied onto every enriched message.
ASSET_COLUMNS = ("asset_type", "model", "parent_id", "location", "rating", "section",
                 "score_weight", "load_weight")
TOPIC_COLUMNS = ("topic_partition", "topic_offset", "received_at", "payload")


def _field(obj: Column, lower_name: str) -> Column:
    """Value of the first entry of a string map whose key equals ``lower_name`` ignoring case."""
    hit = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == lower_name)
    return F.get(hit, 0)["value"]


def _trimmed(payload: Column) -> Column:
    return F.regexp_replace(payload, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


# The next number outside strings, after whole strings and anything that holds no digit.
_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]])')


def _sole_object(text: Column) -> Column:
    """The JSON object that ``text`` is, as a map of texts, or null. Numbers keep the digits they came with."""
    # The parser would write numbers anew and stops after a first value. So numbers become strings, and the
    # text is followed by a mark of its own: if the mark isn't the second item, something else follows the object.
    mark = F.xxhash64(text).cast("string")
    quoted = F.regexp_replace(text, _NUMBER, '$1"$2"')
    items = F.from_json(F.concat(F.lit("["), quoted, F.lit(',{"'), mark, F.lit('":""}]')), "array<map<string,string>>", JSON_RULES)
    whole = F.filter(F.array(items), lambda found: (F.size(found) == 2) & F.map_contains_key(F.get(found, F.lit(1)), mark))
    return F.when(text.startswith("{") & text.endswith("}"), F.get(whole, 0)[0])


def parse_envelopes(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the typed envelope columns and ``is_valid`` to topic rows.

    Added: ``device_id``, ``kind`` (as sent), ``event_time`` (timestamp), ``params``
    (array of ``(variable, value)`` with the JSON value as text) and ``is_valid``.
    """
    text = _trimmed(F.col(payload))
    obj = _sole_object(text)
    # Each step reads the column made by the step before, so the payload is parsed once.
    out = (raw.withColumn("_obj", obj)
           .withColumn("device_id", _field(F.col("_obj"), "iedname"))
           .withColumn("kind", _field(F.col("_obj"), "cktype"))
           .withColumn("_time", _field(F.col("_obj"), "coltime"))
           .withColumn("_params", _field(F.col("_obj"), "iedparam")))
    # One entry that is no object makes the whole list null; then entries are read one by one.
    elements = F.coalesce(
        F.from_json(F.col("_params"), "array<map<string,string>>"),
        F.transform(F.from_json(F.col("_params"), "array<string>"),
                    lambda entry: F.from_json(entry, "map<string,string>")))
    params = F.transform(elements, lambda p: F.struct(
        _field(p, "variablename").alias("variable"), _field(p, "value").alias("value")))
    event_time = F.when(F.col("_time").rlike(_TIME_SHAPE),
                        F.try_to_timestamp(F.col("_time"), F.lit(TIME_FORMAT)))
    out = out.withColumn("event_time", event_time).withColumn("params", params)
    valid = (F.col("_obj").isNotNull() & (F.length("device_id") > 0)
             & F.col("kind").isNotNull() & F.col("event_time").isNotNull())
    out = out.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
    # The typed columns leave through a one-row generator: filters on them (validity, the
    # join key) then stay above it instead of being pushed down into a second JSON parse.
    typed = F.struct("device_id", "kind", "event_time", "params", "is_valid")
    return out.select(*raw.columns, F.inline(F.array(typed)))


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Topic rows that failed validation, with the payload exactly as received."""
    return parsed.where(~F.col("is_valid")).select(
        "topic_partition", "topic_offset", F.col("payload").alias("content"), "received_at")


def prepare_assets(assets: DataFrame) -> DataFrame:
    """The asset register as joined to messages: model trimmed, one row per device."""
    return assets.select("device_id", *[F.trim("model").alias("model") if c == "model"
                                        else F.col(c) for c in ASSET_COLUMNS])


def enrich(parsed: DataFrame, assets: DataFrame) -> DataFrame:
    """Valid messages of known devices with their asset attributes. Unknown devices (exact
    id, so a name with a leading blank is unknown) are dropped; the register is a bounded
    dimension and is broadcast after its size check."""
    dim = bounded_broadcast(prepare_assets(assets))
    return parsed.where("is_valid").join(dim, "device_id", "inner")


def route_by_kind(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into readings (kind ``YC``) and signals (kind ``YX``); other kinds are dropped."""
    return enriched.where(F.col("kind") == "YC"), enriched.where(F.col("kind") == "YX")


def ingest_rows(enriched: DataFrame) -> DataFrame:
    """Enriched messages in the shape stored by the ingest job."""
    return enriched.select("topic_partition", "topic_offset", "device_id", "kind",
                           "event_time", "params", *ASSET_COLUMNS)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a stored topic (partition, offset, arrival time, payload)."""
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)
