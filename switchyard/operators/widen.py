"""Turning envelopes into typed rows: wide readings per equipment class and classified signals.

The parameter list is pivoted inside each row (no shuffle): each metric takes the first
parameter whose variable equals its wire name; an absent or unparsable metric is 0.0, as the
devices' own store does. Unknown parameters are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.catalogue import level_of
from switchyard.functions.metrics import (ATS_METRICS, LV_METRICS, MV_METRICS, TX_METRICS,
                                          wire_name)
from switchyard.sources.messages import ASSET_COLUMNS

MV_TYPE = "MV Switchgear"
TX_TYPE = "Transformer"
LV_PREFIX = "LV Switchgear"
ATS_TYPE = "ATS"


def is_mv(asset_type: Column) -> Column:
    return asset_type == MV_TYPE


def is_tx(asset_type: Column) -> Column:
    return asset_type == TX_TYPE


def is_lv(asset_type: Column) -> Column:
    """LV cabinets: types starting ``LV Switchgear`` plus the legacy plain ``ATS`` type."""
    return asset_type.startswith(LV_PREFIX) | (asset_type == ATS_TYPE)


def is_ats(asset_type: Column) -> Column:
    return (asset_type == ATS_TYPE) | asset_type.endswith("-ATS")


def cabinet_of(asset_type: Column) -> Column:
    """Cabinet kind of an LV type: ``acb`` (incoming, coupler, feeder: cabinets with an air
    circuit breaker), ``ats``, ``capacitor``, ``drawer``; null for other LV types."""
    return (F.when(asset_type.endswith("-Incoming") | asset_type.endswith("-Coupler")
                   | asset_type.endswith("-Feeder"), "acb")
            .when(is_ats(asset_type), "ats")
            .when(asset_type.endswith("-Capacitor"), "capacitor")
            .when(asset_type.endswith("-Drawer"), "drawer"))


def metric_value(params: Column, wire: str, fill: float | None = 0.0) -> Column:
    """Number of the first parameter named ``wire``; ``fill`` (0.0 by default, as the
    devices' own store does) when absent or not a finite number, or null with ``fill=None``."""
    text = F.get(F.filter(params, lambda p: p["variable"] == wire), 0)["value"]
    # With a suffix of its own, a text like "NaN" or "12d" is no number to the cast any more.
    number = F.concat(F.trim(text), F.lit("d")).try_cast("double")
    hit = F.get(F.filter(F.array(number), lambda n: F.abs(n) < float("inf")), 0)
    return hit if fill is None else F.coalesce(hit, F.lit(float(fill)))


def _widen(readings: DataFrame, metrics: Sequence[str], head: Sequence[str],
           wires: dict[str, str] | None = None, fill: float | None = 0.0) -> DataFrame:
    wires = wires or {}
    cols = [metric_value(F.col("params"), wires.get(m, wire_name(m)), fill).alias(m)
            for m in metrics]
    return readings.select(*head, *cols)


def _head() -> tuple:
    return ("device_id", "event_time", F.col("topic_offset").alias("seq"), *ASSET_COLUMNS)


def widen_mv(readings: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """MV readings (44 metrics) of MV switchgear; ``fill`` as in :func:`metric_value`."""
    return _widen(readings.where(is_mv(F.col("asset_type"))), MV_METRICS, _head(), fill=fill)


def widen_tx(readings: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Transformer readings: four winding temperatures."""
    return _widen(readings.where(is_tx(F.col("asset_type"))), TX_METRICS, _head(), fill=fill)


def widen_lv(readings: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """LV cabinet readings (11 metrics) tagged with the cabinet kind; the operation counter
    is truncated toward zero to an integer."""
    lv = readings.where(F.col("asset_type").startswith(LV_PREFIX))
    head = ("device_id", "event_time", F.col("topic_offset").alias("seq"),
            cabinet_of(F.col("asset_type")).alias("cabinet"), *ASSET_COLUMNS)
    out = _widen(lv, LV_METRICS, head, fill=fill)
    return out.withColumn("operation_number", F.col("operation_number").try_cast("int"))


def widen_ats(readings: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Transfer-switch readings: voltages ua..uc and currents ia..ic. The type splits at the
    first ``-`` into class and subclass (no subclass for the plain ``ATS`` type)."""
    ats = readings.where(is_ats(F.col("asset_type")))
    t = F.col("asset_type")
    head = ("device_id", "event_time", F.col("topic_offset").alias("seq"),
            F.split_part(t, F.lit("-"), F.lit(1)).alias("asset_class"),
            F.when(F.instr(t, "-") > 0,
                   F.substring(t, F.instr(t, "-") + 1, F.length(t))).alias("asset_subclass"))
    return _widen(ats, ATS_METRICS, head, {m: m.capitalize() for m in ATS_METRICS}, fill)


def classify_signals(signals: DataFrame) -> DataFrame:
    """Signal rows: the first parameter only gives variable and integer value (null if the
    value is not an integer); level from the catalogue. Messages without parameters give no
    row."""
    first = F.get(F.col("params"), 0)
    return (signals.where(first.isNotNull())
            .select("device_id", "event_time", F.col("topic_offset").alias("seq"),
                    first["variable"].alias("variable"),
                    first["value"].try_cast("int").alias("value"))
            .withColumn("level", level_of(F.col("variable"))))
