"""History tables, report tables and current-state snapshots on shared storage.

History is stored as Parquet partitioned by ``event_date`` so time-range scans prune whole
partitions. Reports are partitioned by period and written with dynamic partition overwrite:
re-running a period replaces exactly that period's rows. Snapshots replace the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_history(df: DataFrame, path: str, stamp_ingest: bool = True) -> None:
    """Append rows to a history table partitioned by event date, stamped with an ingest time
    (the only place that reads the clock)."""
    out = df.withColumn("ingest_time", F.current_timestamp()) if stamp_ingest else df
    (out.withColumn("event_date", F.to_date("event_time"))
     .write.mode("append").partitionBy("event_date").parquet(path))


def scan_history(spark: SparkSession, path: str, start: str, end: str,
                 columns: Sequence[str]) -> DataFrame:
    """Rows with ``start <= event_time < end`` (UTC ``yyyy-MM-dd HH:mm:ss``) and the given
    columns. The event-date bound prunes partitions of a partitioned table; the exact bound
    is pushed into the Parquet scan as a row-group filter."""
    df = spark.read.parquet(path)
    t0, t1 = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    if "event_date" in df.columns:
        df = df.where((F.col("event_date") >= F.to_date(t0)) & (F.col("event_date") <= F.to_date(t1)))
    return df.where((F.col("event_time") >= t0) & (F.col("event_time") < t1)).select(*columns)


def write_report(df: DataFrame, path: str, period: str = "period") -> None:
    """Write report rows partitioned by ``period``, replacing only the periods present in
    ``df``: a re-run of a period never duplicates its rows."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(period).parquet(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def sync_snapshot(df: DataFrame, path: str) -> None:
    """Replace a current-state table with a fresh snapshot (truncate and reload)."""
    df.write.mode("overwrite").parquet(path)


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                truncate: bool = False) -> None:
    """Export rows to a reporting database. With ``truncate`` the table is emptied and
    reloaded in place (its definition and grants stay)."""
    writer = df.write.mode("overwrite" if truncate else "append")
    if truncate:
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Rows of a query run inside the database (filters and aggregates stay there)."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .options(**(properties or {})).load())


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str,
                          partitions: int, properties: dict | None = None) -> DataFrame:
    """Parallel read of a table split into ``partitions`` ranges of a numeric key between
    its minimum and maximum, found by a bounds query first."""
    bounds = read_jdbc(spark, url, f"SELECT min({column}) AS lo, max({column}) AS hi FROM {table}",
                       properties).first()
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**(properties or {})))
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", column).option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"])).option("numPartitions", str(partitions))
            .load())
