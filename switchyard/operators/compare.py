"""Change of a measure against the key's previous calendar period of the same grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.periods import previous_period

# Change threshold: 5 % as stored in single precision, so exactly 5 % is flat.
CHANGE_THRESHOLD = 0.05000000074505806


def compare_periods(df: DataFrame, keys: Sequence[str], value: str,
                    ratio_name: str = "change_ratio", label_name: str = "change_label",
                    threshold: float = CHANGE_THRESHOLD) -> DataFrame:
    """Add ``(value - previous) / previous`` and its label.

    ``df`` holds one row per key, ``grain`` and ``period``. The previous value is the key's
    row for the calendar period right before; without one the ratio is 0 and the label ''.
    A previous value of 0 gives ratio 0 and '' when the value is 0 too, else a null ratio
    labelled by the sign of the value. Labels: ``increased`` (ratio >= threshold),
    ``decreased`` (ratio <= -threshold), else ``flat``.
    """
    w = Window.partitionBy(*keys, "grain").orderBy("period")
    prev_period = F.lag("period").over(w)
    prev_value = F.lag(value).over(w)
    out = (df.withColumn("_pp", prev_period).withColumn("_pv", prev_value)
           .withColumn("_has", F.coalesce(
               F.col("_pp") == previous_period(F.col("grain"), F.col("period")), F.lit(False))))
    v, p = F.col(value), F.col("_pv")
    ratio = (F.when(~F.col("_has"), F.lit(0.0))
             .when(p == 0, F.when(v == 0, F.lit(0.0)))
             .otherwise(F.try_divide(v - p, p)))
    label = (F.when(~F.col("_has"), F.lit(""))
             .when(p == 0, F.when(v == 0, F.lit("")).when(v > 0, F.lit("increased"))
                   .otherwise(F.lit("decreased")))
             .when(F.col(ratio_name) >= threshold, F.lit("increased"))
             .when(F.col(ratio_name) <= -threshold, F.lit("decreased"))
             .otherwise(F.lit("flat")))
    out = out.withColumn(ratio_name, ratio.cast("double")).withColumn(label_name, label)
    return out.drop("_pp", "_pv", "_has")
