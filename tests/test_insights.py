"""Causes, corrections, daily energy and reliability against their reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from switchyard.plans import insights, insights_sql
from tests.conftest import DATA, ODD, assert_same_rows, check_against_sql, rows_of_spark

JOBS = ("alarm_causes", "alarm_report_corrections", "device_energy_day", "model_reliability")


@pytest.mark.parametrize("name", JOBS)
def test_jobs_equal_sql_on_odd_rows(spark, name):
    assert check_against_sql(spark, getattr(insights, name), getattr(insights_sql, f"{name.upper()}_SQL"), ODD)


def test_the_forecast_errs_half_as_much_as_the_mean_so_far(spark):
    folder = os.path.join(DATA, "sf0.1")
    loads = insights.mv_load(spark, folder).persist()
    actual = loads.groupBy("device_id", F.date_format("event_time", "yyyy-MM").alias("period")).agg(
        F.avg("m").alias("actual"), F.count("m").alias("n")).where("n >= 20")
    before = loads.where("event_time < '2025-01-01'").groupBy("device_id").agg(F.avg("m").alias("mean"))
    errors = insights.mv_load_forecast(spark, folder).join(actual, ["device_id", "period"]).join(before, "device_id").agg(
        F.avg(F.abs(F.col("load") - F.col("actual"))), F.avg(F.abs(F.col("mean") - F.col("actual"))), F.count("n")).first()
    assert errors[2] >= 40 and errors[0] <= errors[1] / 2
    early = insights.forecast_load(loads.where("event_time < '2025-01-01'"), "2025-01-01")
    assert_same_rows(rows_of_spark(early), rows_of_spark(insights.forecast_load(loads, "2025-01-01")))
    loads.unpersist()
