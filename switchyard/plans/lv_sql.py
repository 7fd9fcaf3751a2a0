"""Reference SQL (DuckDB) of the LV cabinet reports, used by the tests."""

from __future__ import annotations

from switchyard.plans.sqlparts import T, change, grains, month, profile, rated_amps
from switchyard.plans.tx_sql import fault_ledger_sql

_LV = ("lv AS (SELECT device_id, asset_type, location, section, rating FROM assets "
       "WHERE asset_type = 'ATS' OR asset_type LIKE 'LV Switchgear%')")
_GROUP = ["asset_type", "location", "section"]
_RATED = f"coalesce({rated_amps()}, 1.0)"
_MONTH_GRAINS = ("(VALUES ('quarter', substr(mon, 1, 4) || '-' || "
                 "CAST((CAST(substr(mon, 6, 2) AS INT) + 2) // 3 AS VARCHAR)), "
                 "('year', substr(mon, 1, 4))) AS gp(grain, period)")

_ALARMS = (f"{_LV}, raw AS (SELECT DISTINCT device_id, seq, variable, level, event_time "
           f"FROM signal_history WHERE value = 1), "
           f"a AS (SELECT raw.device_id, asset_type, location, section, variable, level, grain, period "
           f"FROM raw JOIN lv USING (device_id), {grains()})")

LV_ALARM_PROFILE_SQL = f"WITH {_ALARMS}, " + profile("a", ["device_id", "grain", "period"], True)
LV_FLEET_ALARM_PROFILE_SQL = f"WITH {_ALARMS}, " + profile("a", _GROUP + ["grain", "period"])


def _rows(columns: str) -> str:
    return (f"{_LV}, h AS (SELECT DISTINCT device_id, event_time, seq, {columns} FROM lv_history), "
            f"r AS (SELECT h.*, asset_type, location, section, rating FROM h JOIN lv USING (device_id))")


_FACTOR = (f"{_rows('power_factor')}, pf AS (SELECT device_id, asset_type, location, section, "
           f"{month()} AS mon, avg(power_factor) AS power_factor FROM r GROUP BY ALL)")

LV_POWER_FACTOR_MONTH_SQL = f"WITH {_FACTOR} SELECT device_id, mon AS period, power_factor FROM pf"


def _lists(keys: list[str]) -> str:
    k = ", ".join(keys)
    return (f"WITH {_FACTOR}, pg AS (SELECT pf.*, grain, period FROM pf, {_MONTH_GRAINS}) "
            f"SELECT {k}, grain, period, "
            f"coalesce(string_agg(mon, ',' ORDER BY mon) FILTER (WHERE power_factor > 0.9), '') AS high_months, "
            f"coalesce(string_agg(mon, ',' ORDER BY mon) FILTER (WHERE NOT coalesce(power_factor > 0.9, false)), '') AS low_months "
            f"FROM pg GROUP BY ALL")


LV_POWER_FACTOR_LISTS_SQL = _lists(["device_id"])
LV_FLEET_POWER_FACTOR_LISTS_SQL = _lists(_GROUP)

_CURRENTS = "phase_l1_current_percent, phase_l2_current_percent, phase_l3_current_percent"
_VOLTS = "phase_l1_l2_voltage, phase_l2_l3_voltage, phase_l3_l1_voltage"
_MEAN_FRACTION = ("(avg(phase_l1_current_percent) + avg(phase_l2_current_percent) + "
                  "avg(phase_l3_current_percent)) / 3 / 100")

_MONTHLY_AMPS = (f"{_rows(_CURRENTS)}, mc AS (SELECT device_id, asset_type, location, section, rating, "
                 f"{month()} AS mon, {_MEAN_FRACTION} AS fraction FROM r GROUP BY ALL), "
                 f"ma AS (SELECT *, fraction * {_RATED} AS amps FROM mc), "
                 f"mg AS (SELECT ma.*, grain, period FROM ma, {_MONTH_GRAINS})")

LV_CURRENT_MONTH_SQL = f"WITH {_MONTHLY_AMPS} SELECT device_id, mon AS period, fraction, amps FROM ma"

LV_LOAD_MONTHS_SQL = (f"WITH {_MONTHLY_AMPS} SELECT device_id, grain, period, "
                      f"arg_min(mon, (amps, mon)) AS min_month, arg_min(mon, (-amps, mon)) AS max_month "
                      f"FROM mg WHERE amps IS NOT NULL GROUP BY ALL")

LV_FLEET_LOAD_MONTHS_SQL = (f"WITH {_MONTHLY_AMPS} SELECT asset_type, location, section, grain, period, "
                            f"arg_min(mon, (amps, mon, device_id)) AS min_month, "
                            f"arg_min(mon, (-amps, mon, device_id)) AS max_month "
                            f"FROM mg WHERE amps IS NOT NULL GROUP BY ALL")

_DEVICE_CV = (
    f"{_rows(_CURRENTS + ', ' + _VOLTS)}, cv AS (SELECT device_id, asset_type, location, section, rating, "
    f"grain, period, "
    f"greatest(max(phase_l1_current_percent), max(phase_l2_current_percent), max(phase_l3_current_percent)) / 100 AS max_fraction, "
    f"least(min(phase_l1_current_percent), min(phase_l2_current_percent), min(phase_l3_current_percent)) / 100 AS min_fraction, "
    f"{_MEAN_FRACTION} AS mean_fraction, "
    f"greatest(max(phase_l1_l2_voltage), max(phase_l2_l3_voltage), max(phase_l3_l1_voltage)) AS max_voltage, "
    f"least(min(phase_l1_l2_voltage), min(phase_l2_l3_voltage), min(phase_l3_l1_voltage)) AS min_voltage, "
    f"(avg(phase_l1_l2_voltage) + avg(phase_l2_l3_voltage) + avg(phase_l3_l1_voltage)) / 3 AS mean_voltage "
    f"FROM r, {grains()} GROUP BY ALL), "
    f"cw AS (SELECT *, {_RATED} AS rated FROM cv)")

LV_CURRENT_VOLTAGE_SQL = (
    f"WITH {_DEVICE_CV}, cx AS (SELECT *, (mean_fraction * rated - rated) / rated AS vs_rating FROM cw) "
    f"SELECT device_id, grain, period, max_fraction, min_fraction, mean_fraction, "
    f"max_fraction * rated AS max_amps, min_fraction * rated AS min_amps, mean_fraction * rated AS mean_amps, "
    f"max_voltage, min_voltage, mean_voltage, vs_rating, "
    f"CASE WHEN vs_rating >= {T} THEN 'above' WHEN vs_rating <= -{T} THEN 'below' ELSE 'at' END AS label FROM cx")

LV_FLEET_VOLTAGE_SQL = (
    f"WITH {_DEVICE_CV}, fv AS (SELECT asset_type, location, section, grain, period, "
    f"max(max_voltage) AS max_voltage, min(min_voltage) AS min_voltage, avg(mean_voltage) AS mean_voltage "
    f"FROM cw GROUP BY ALL) SELECT *, (mean_voltage - 400) / 400 AS vs_rating, "
    f"CASE WHEN mean_voltage > 440.00000000000006 THEN 'above' WHEN mean_voltage <= 340 THEN 'below' "
    f"ELSE 'at' END AS label FROM fv")

LV_TRIP_LEDGER_SQL = fault_ledger_sql(
    "SELECT device_id FROM assets WHERE asset_type = 'ATS' OR asset_type LIKE 'LV Switchgear%'", "GPI1")


def _utilisation(keys: list[str]) -> str:
    inner = LV_TRIP_LEDGER_SQL[len("WITH "):]
    ctes = inner[:inner.index("SELECT dv.device_id")].rstrip().rstrip(",")
    final = inner[inner.index("SELECT dv.device_id"):]
    k = ", ".join(keys)
    return (f"WITH {ctes}, led AS ({final}), {_LV}, "
            f"lg AS (SELECT led.device_id, run_min, asset_type, location, section, grain, gp.period "
            f"FROM led JOIN lv USING (device_id), "
            f"(VALUES ('quarter', substr(led.period, 1, 4) || '-' || CAST((CAST(substr(led.period, 6, 2) AS INT) + 2) // 3 AS VARCHAR)), "
            f"('year', substr(led.period, 1, 4))) AS gp(grain, period)), "
            f"du AS (SELECT device_id, asset_type, location, section, grain, period, sum(run_min) / 60.0 AS run_hours "
            f"FROM lg GROUP BY ALL), "
            f"dv2 AS (SELECT *, run_hours / CASE WHEN grain = 'quarter' THEN 2160.0 ELSE 8760.0 END AS utilisation FROM du), "
            f"fu AS (SELECT {k}, grain, period, sum(run_hours) AS run_hours, avg(utilisation) AS utilisation "
            f"FROM dv2 GROUP BY ALL) "
            + change("fu", keys, "run_hours", keys + ["grain", "period", "run_hours", "utilisation"]))


LV_UTILISATION_SQL = _utilisation(["device_id"])
LV_FLEET_UTILISATION_SQL = _utilisation(_GROUP)

LV_HEALTH_MONTH_SQL = (
    f"WITH {_LV}, s AS (SELECT device_id, {month()} AS period, level FROM signal_history "
    f"WHERE value = 1 AND level IS NOT NULL), "
    f"g AS (SELECT device_id, period, max(CASE WHEN level = 1 THEN 1 ELSE 0 END) AS h1, "
    f"max(CASE WHEN level = 2 THEN 1 ELSE 0 END) AS h2, max(CASE WHEN level = 3 THEN 1 ELSE 0 END) AS h3, "
    f"min(level) AS worst FROM s JOIN lv USING (device_id) GROUP BY ALL) "
    f"SELECT g.device_id, period, CAST(greatest(100 - 40 * h1 - 10 * h2 - 5 * h3, "
    f"CASE worst WHEN 1 THEN 0 WHEN 2 THEN 70 ELSE 80 END) AS INTEGER) AS score, asset_type, location, section "
    f"FROM g JOIN lv USING (device_id)")

LV_ENERGY_SQL = (
    f"WITH {_LV}, h AS (SELECT DISTINCT device_id, event_time, seq, active_electric_degree, "
    f"reactive_electric_degree FROM lv_history), r AS (SELECT h.* FROM h JOIN lv USING (device_id)), "
    f"e AS (SELECT device_id, grain, period, max(active_electric_degree) - min(active_electric_degree) AS active, "
    f"max(reactive_electric_degree) - min(reactive_electric_degree) AS reactive FROM r, {grains()} GROUP BY ALL), "
    f"b AS (SELECT *, active + reactive AS total, reactive / (active + reactive + 0.01) AS share, "
    f"CASE WHEN reactive / (active + reactive + 0.01) > 0.1 THEN 'attention' ELSE 'reasonable' END AS label FROM e) "
    + change("b", ["device_id"], "total",
             ["device_id", "grain", "period", "active", "reactive", "total", "share", "label"]))
