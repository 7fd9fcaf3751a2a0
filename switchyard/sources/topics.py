"""Publishing rows as keyed JSON messages, in batch or as a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, key: str | None, fields: Sequence[str]) -> DataFrame:
    """``(key, value)`` rows: the value is a JSON object of ``fields`` (nulls written as JSON
    null), the key a column's text or null for unkeyed messages."""
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), value.alias("value"))


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def publish_files(messages: DataFrame, path: str) -> None:
    """Write messages as JSON lines, the offline stand-in for a topic."""
    messages.write.mode("append").json(path)
