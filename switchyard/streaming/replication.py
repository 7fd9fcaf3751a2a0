"""Streaming change capture: captured row changes to wide-column cells.

Each micro-batch re-reads the replication flows (so configuration changes apply to the next
batch), routes its changes, and writes every cell write with its ``(change_id, position)``
version under ``batch=N`` (overwrite, so a replayed batch replaces itself). The cell tables
are the last write per cell over all batches (:func:`current_cells`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from switchyard.sources import cells


def process_changes(spark: SparkSession, batch: DataFrame, batch_id: int, flows_path: str,
                    out: str) -> None:
    routed = cells.cdc_route(batch, spark.read.parquet(flows_path))
    cells.cell_writes(routed).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")


def start_replication(spark: SparkSession, changes: DataFrame, flows_path: str, out: str,
                      checkpoint: str, available_now: bool = False,
                      interval: str = "60 seconds") -> StreamingQuery:
    writer = (changes.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_changes(spark, df, bid, flows_path, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def current_cells(spark: SparkSession, out: str) -> DataFrame:
    """The replicated cells: the last write per cell over every batch."""
    return cells.last_write(spark.read.parquet(out).drop("batch")).select(
        "target", "row_key", "family", "qualifier", "value")
