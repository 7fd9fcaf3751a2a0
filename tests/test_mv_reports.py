"""MV switchgear reports against their reference SQL on the small and the odd table sets."""

import pytest

from switchyard.plans import mv, mv_sql
from tests.conftest import ODD, SMALL, check_against_sql

CASES = [
    ("mv_health_month", mv_sql.MV_HEALTH_MONTH_SQL),
    ("mv_health", mv_sql.MV_HEALTH_SQL),
    ("mv_fleet_health_month", mv_sql.MV_FLEET_HEALTH_MONTH_SQL),
    ("mv_fleet_health", mv_sql.MV_FLEET_HEALTH_SQL),
    ("mv_fleet_health_grades", mv_sql.MV_FLEET_HEALTH_GRADES_SQL),
    ("mv_alarm_profile", mv_sql.MV_ALARM_PROFILE_SQL),
    ("mv_fleet_alarm_profile", mv_sql.MV_FLEET_ALARM_PROFILE_SQL),
    ("mv_voltage_condition", mv_sql.MV_VOLTAGE_CONDITION_SQL),
    ("mv_power_factor", mv_sql.MV_POWER_FACTOR_SQL),
    ("mv_temperature", mv_sql.MV_TEMPERATURE_SQL),
    ("mv_energy", mv_sql.MV_ENERGY_SQL),
    ("mv_fleet_energy", mv_sql.MV_FLEET_ENERGY_SQL),
    ("mv_load_factor", mv_sql.MV_LOAD_FACTOR_SQL),
    ("mv_fleet_load_factor", mv_sql.MV_FLEET_LOAD_FACTOR_SQL),
    ("mv_fleet_load_grades", mv_sql.MV_FLEET_LOAD_GRADES_SQL),
    ("mv_utilisation", mv_sql.MV_UTILISATION_SQL),
    ("mv_fleet_utilisation", mv_sql.MV_FLEET_UTILISATION_SQL),
    ("mv_fleet_utilisation_grades", mv_sql.MV_FLEET_UTILISATION_GRADES_SQL),
    ("mv_usage_stats", mv_sql.MV_USAGE_STATS_SQL),
    ("mv_most_alarms", mv_sql.MV_MOST_ALARMS_SQL),
    ("mv_fleet_usage_stats", mv_sql.MV_FLEET_USAGE_STATS_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    check_against_sql(spark, getattr(mv, name), sql, folder)
