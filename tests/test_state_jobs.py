"""Live-state and history jobs against their reference SQL on the small and odd table sets."""

import pytest

from switchyard.plans import state, state_sql
from tests.conftest import ODD, SMALL, check_against_sql

CASES = [
    "mv_latest_readings", "lv_latest_readings", "latest_signal_state",
    "current_state_snapshot_sync", "live_health_score", "mv_run_ledger_month",
    "mv_run_ledger_quarter", "ats_signal_ledger", "liveness_merge", "signal_clear_runs",
    "signal_keyed_lists", "mv_power_count_window_sum", "mv_current_count_window_avg",
    "lv_operations_count_window_int_avg", "mv_history_dedup", "signal_counts_range",
    "readings_above_limit", "history_range_scan", "report_period_replace",
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, folder):
    sql = getattr(state_sql, name.upper() + "_SQL")
    check_against_sql(spark, getattr(state, name), sql, folder)


def test_partition_counts_cover_every_row(spark):
    df = state.partition_counts(spark, SMALL)
    total = spark.read.parquet(f"{SMALL}/signal_history.parquet").count()
    assert sum(r["n"] for r in df.collect()) == total
