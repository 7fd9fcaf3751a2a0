"""Transformer reports against their reference SQL on the small and the odd table sets."""

import pytest

from switchyard.plans import tx, tx_sql
from tests.conftest import ODD, SMALL, check_against_sql

CASES = [
    ("tx_health", tx_sql.TX_HEALTH_SQL),
    ("tx_fleet_health", tx_sql.TX_FLEET_HEALTH_SQL),
    ("tx_alarm_profile", tx_sql.TX_ALARM_PROFILE_SQL),
    ("tx_fleet_alarm_profile", tx_sql.TX_FLEET_ALARM_PROFILE_SQL),
    ("tx_load_month", tx_sql.TX_LOAD_MONTH_SQL),
    ("tx_supply", tx_sql.TX_SUPPLY_SQL),
    ("tx_supply_change", tx_sql.TX_SUPPLY_CHANGE_SQL),
    ("tx_fleet_supply", tx_sql.TX_FLEET_SUPPLY_SQL),
    ("tx_top3_load", tx_sql.TX_TOP3_LOAD_SQL),
    ("tx_utilisation", tx_sql.TX_UTILISATION_SQL),
    ("tx_fleet_utilisation", tx_sql.TX_FLEET_UTILISATION_SQL),
    ("tx_usage_stats", tx_sql.TX_USAGE_STATS_SQL),
    ("tx_fan_ledger", tx_sql.TX_FAN_LEDGER_SQL),
    ("fault_ledger_seed", tx_sql.FAULT_LEDGER_SEED_SQL),
    ("tx_fan_runtime", tx_sql.TX_FAN_RUNTIME_SQL),
    ("tx_fleet_fan_runtime", tx_sql.TX_FLEET_FAN_RUNTIME_SQL),
    ("tx_fleet_usage_stats", tx_sql.TX_FLEET_USAGE_STATS_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    check_against_sql(spark, getattr(tx, name), sql, folder)


def test_fleet_usage_stats_runs(spark):
    df = tx.tx_fleet_usage_stats(spark, SMALL)
    assert df.count() > 0
