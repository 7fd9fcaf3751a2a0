"""Spark session settings and shared scratch folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "switchyard", extra: dict | None = None) -> SparkSession:
    """Return a session pinned to UTC with adaptive execution on.

    Times in the data are UTC instants and every period label is a UTC calendar period, so the
    session zone is fixed. Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints must live where every executor can reach them, so the
    folder is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/switchyard/{name}-{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str, default: str) -> Iterator[None]:
    before = spark.conf.get(name, default)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def finished_shuffles_deleted(spark: SparkSession):
    """Within this block Spark deletes a job's shuffle files as soon as the job ends, instead of when
    the driver collects garbage. For jobs whose result is stored and needs them no more."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", "false")


def small_arrow_batches(spark: SparkSession):
    """Jobs run within this block pass rows to Python a few MB at a time. For rows that are large
    themselves, of which both sides would hold many."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m", "64m")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and return the checkpointed frame.

    Used where a costly input (parsed messages, de-duplicated readings) feeds a job that
    reads it twice: both reads then scan the checkpoint instead of recomputing the input."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    with finished_shuffles_deleted(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # planned anew, under that setting
