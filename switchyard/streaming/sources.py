"""Stream sources and stream-side helpers: typed JSON streams, event-time watermarks and
SQL over streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream of JSON-lines records with a declared schema; a missing field is null and a
    record that does not parse gives a row of nulls (nothing is inferred)."""
    return spark.readStream.schema(schema).option("mode", "PERMISSIVE").json(path)


def with_event_time(stream: DataFrame, column: str, delay: str, millis: bool = False,
                    name: str = "event_ts") -> DataFrame:
    """Declare event time: ``name`` from ``column`` (epoch milliseconds when ``millis``)
    and a watermark ``delay`` behind the latest event seen."""
    ts = F.timestamp_millis(F.col(column)) if millis else F.col(column)
    return stream.withColumn(name, ts).withWatermark(name, delay)


def stream_sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run a SQL query over streams or tables passed by name (``{name}`` in the query);
    append-only projections and filters keep the result a stream in append mode."""
    return spark.sql(query, **frames)
