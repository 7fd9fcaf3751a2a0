"""Closing jobs against their reference SQL, and what the SQL can't show."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchyard.plans import closing, closing_sql
from tests.conftest import ODD, SMALL, check_against_sql
from tests.test_plans import plan_of

JOBS = ("maintenance_overdue_alarms", "fault_ledger_month_close", "quarter_close_report", "signal_history_late_rows")


@pytest.mark.parametrize("name", JOBS)
def test_jobs_equal_sql(spark, name):
    check_against_sql(spark, getattr(closing, name), getattr(closing_sql, f"{name.upper()}_SQL"), SMALL)


@pytest.mark.parametrize("name", JOBS[:3])
def test_jobs_equal_sql_on_odd_rows(spark, name):
    check_against_sql(spark, getattr(closing, name), getattr(closing_sql, f"{name.upper()}_SQL"), ODD)


def test_a_fault_over_a_month_end_is_split(spark):
    rows = spark.sql("SELECT 'a' AS device_id, timestamp'2025-01-31 23:00:00' AS event_time, 1L AS seq, 1 AS value "
                     "UNION ALL SELECT 'a', timestamp'2025-02-01 02:00:00', 2L, 0")
    found = {r.period: (r.down_min, r.status) for r in closing.faults_by_month(rows).collect()}
    assert found == {"2025-01": (60.0, 1), "2025-02": (120.0, 0)}


def test_limits_fall_on_the_last_day_of_short_months(spark):
    log = spark.sql("SELECT 'a' AS device_id, ' MAINTENANCE ' AS kind, timestamp'2021-03-31 05:00:00' AS finished_at")
    assets = spark.sql("SELECT 'a' AS device_id, 'ATS' AS asset_type")
    alarms = closing.overdue_alarms(log, assets, F.expr("timestamp'2023-02-28 05:00:00'")).collect()
    assert [(r.event_time, r.variable) for r in alarms] == [(dt.datetime(2023, 2, 28, 5), "NoMaintenanceNearlyYears")]


def test_another_quarter(spark):
    rows = closing.quarter_close_report(spark, SMALL, "2024-04-01").collect()
    assert {r.period for r in rows} == {"2024-1"}
