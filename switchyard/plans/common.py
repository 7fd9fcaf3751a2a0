"""Shared inputs of the report jobs: equipment classes, de-duplicated history, period keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.periods import grain_periods, month_periods
from switchyard.operators.dims import bounded_broadcast
from switchyard.operators.widen import is_lv, is_mv, is_tx
from switchyard.sources.tables import read_table

# Fleet keys: a site, a bus of a site, a transformer class and an LV group.
SITE = ("asset_type", "model", "location")
BUS = SITE + ("section",)
TX_CLASS = ("asset_type", "section")
LV_GROUP = ("asset_type", "location", "section")
ASSET_KEYS = ("asset_type", "model", "parent_id", "location", "rating", "section",
              "score_weight", "load_weight")
ORDER = ("event_time", "seq")


def assets(spark: SparkSession, folder: str) -> DataFrame:
    """The asset register with the model trimmed."""
    return read_table(spark, folder, "assets").withColumn("model", F.trim("model"))


def devices(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Assets of one class: ``mv``, ``tx`` or ``lv`` (LV cabinets and the legacy ATS type)."""
    test = {"mv": is_mv, "tx": is_tx, "lv": is_lv}[kind]
    return assets(spark, folder).where(test(F.col("asset_type")))


def attach(df: DataFrame, dim: DataFrame, columns: Sequence[str] = ASSET_KEYS) -> DataFrame:
    """Inner join of facts to a class of devices; the device table is broadcast after its
    size check, so the facts keep their partitioning."""
    dim = dim.select("device_id", *[c for c in columns if c != "device_id"])
    return df.join(bounded_broadcast(dim), "device_id", "inner")


def history(spark: SparkSession, folder: str, table: str, columns: Sequence[str],
            where: Column | None = None, dedup: bool = True) -> DataFrame:
    """Rows of a history table with the columns asked for, stored copies (same device and
    ``seq``) counted once. Filters and the projection reach the Parquet scan.

    Jobs that only take maxima and minima pass ``dedup=False``: a copy cannot change them,
    and the de-duplicating shuffle of every row is saved."""
    df = read_table(spark, folder, table)
    if where is not None:
        df = df.where(where)
    df = df.select("device_id", "event_time", "seq", *columns)
    return df.dropDuplicates(["device_id", "seq"]) if dedup else df


def signals(spark: SparkSession, folder: str, where: Column | None = None,
            dedup: bool = True) -> DataFrame:
    """Signal history; with ``dedup`` stored copies (same device, seq and variable) once."""
    df = read_table(spark, folder, "signal_history")
    if where is not None:
        df = df.where(where)
    df = df.select("device_id", "event_time", "seq", "variable", "value", "level")
    return df.dropDuplicates(["device_id", "seq", "variable"]) if dedup else df


def by_grain(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """Each row once per grain: adds ``grain`` and ``period`` (quarter and year)."""
    return df.select("*", F.inline(grain_periods(F.col(ts))))


def months_by_grain(df: DataFrame, month: str = "month") -> DataFrame:
    """Monthly rows once per grain: adds ``grain`` and ``period`` of the month label."""
    return df.select("*", F.inline(month_periods(F.col(month))))
