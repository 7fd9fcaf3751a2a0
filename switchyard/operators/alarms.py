"""Threshold alarms derived from LV cabinet readings.

``R`` is the rated current (amps of a rating ending in ``A``; readings of devices without one
raise nothing), ``I = (sum of the three current percentages / current_scale) * R / 3`` and
``V`` the mean of the three line voltages. Rules are independent: every rule that matches a
reading fires, and alarms never clear. Each fired alarm becomes a raised signal row
(value 1) with its catalogue level, so derived alarms join ingested signals downstream.
All rules run in one pass over the readings: no shuffle, no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.catalogue import level_of
from switchyard.functions.metrics import LV_CURRENTS, LV_VOLTAGES
from switchyard.functions.ratings import rated_amps
from switchyard.operators.widen import cabinet_of

# Voltage bands of ACB cabinets around the 400 V nominal (440 V is 400 x 1.1 in doubles).
NOMINAL_V = 400.0
HIGH_V = 440.00000000000006
SLIGHT_LOW_V = 360.0
LOW_V = 340.0
DRAWER_MAX_V = 690.0
# Current bands relative to the rating.
OVER_FACTOR = 1.05
NEAR_FACTOR = 0.9
# Contact wear and operation count limits.
WEAR_FULL, WEAR_HIGH = 1.0, 0.9
OPERATIONS_HIGH, OPERATIONS_LOW = 500, 100


def _rules(cabinet: Column, i: Column, r: Column, v: Column, wear: Column,
           operations: Column) -> list[tuple[str, Column]]:
    acb, drawer = cabinet == "acb", cabinet == "drawer"
    return [
        ("OverCurrent", (acb | drawer) & (i >= r * OVER_FACTOR)),
        ("SlightOverCurrent", (i > r) & (i < r * OVER_FACTOR)),
        ("UnderCurrent", (i >= r * NEAR_FACTOR) & (i <= r)),
        ("OverVoltage", acb & (v >= HIGH_V)),
        ("SlightOverVoltage", acb & (v > NOMINAL_V) & (v < HIGH_V)),
        ("SlightUnderVoltage", acb & (v >= LOW_V) & (v < SLIGHT_LOW_V)),
        ("UnderVoltage", acb & (v < LOW_V)),
        ("ContactWear", acb & (wear == WEAR_FULL)),
        ("ContactWear90", acb & (wear >= WEAR_HIGH)),
        ("OperationNumber500", drawer & (operations > OPERATIONS_HIGH)),
        ("OperationNumber100", drawer & (operations > OPERATIONS_LOW)),
        ("RunVoltage690", drawer & (v >= DRAWER_MAX_V)),
    ]


def derive_alarms(readings: DataFrame, current_scale: float = 100.0) -> DataFrame:
    """Raised alarm signals of LV readings joined to their assets (``asset_type`` and
    ``rating`` columns). ``current_scale`` turns the stored percentages into fractions."""
    r = rated_amps(F.col("rating"))
    i = (F.col(LV_CURRENTS[0]) + F.col(LV_CURRENTS[1]) + F.col(LV_CURRENTS[2])) / current_scale * r / 3
    v = (F.col(LV_VOLTAGES[0]) + F.col(LV_VOLTAGES[1]) + F.col(LV_VOLTAGES[2])) / 3
    cabinet = cabinet_of(F.col("asset_type"))
    rules = _rules(cabinet, i, r, v, F.col("contact_wear"), F.col("operation_number"))
    fired = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    rows = readings.where(r.isNotNull() & cabinet.isNotNull())
    return (rows.select("device_id", "event_time", "seq", F.explode(fired).alias("variable"))
            .select("device_id", "event_time", "seq", "variable", F.lit(1).alias("value"),
                    level_of(F.col("variable")).alias("level")))
