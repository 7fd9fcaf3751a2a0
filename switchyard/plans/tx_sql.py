"""Reference SQL (DuckDB) of the transformer reports and the fault ledgers, used by the tests."""

from __future__ import annotations

from switchyard.plans.sqlparts import LEVEL_FLAGS, change, grains, month, profile, rated_kva, score, utc

_TX = ("tx AS (SELECT device_id, asset_type, trim(model) AS model, location, section, rating, "
       "parent_id FROM assets WHERE asset_type = 'Transformer')")
_SITE = ["asset_type", "model", "location"]
_BUS = _SITE + ["section"]
_CLASS = ["asset_type", "section"]

_HEALTH = (f"{_TX}, s AS (SELECT device_id, level, event_time FROM signal_history "
           f"WHERE value = 1 AND level IS NOT NULL), "
           f"g AS (SELECT s.device_id, grain, period, {LEVEL_FLAGS} FROM s JOIN tx USING (device_id), "
           f"{grains()} GROUP BY ALL), "
           f"d AS (SELECT g.device_id, asset_type, model, location, section, grain, period, "
           f"{score()} AS score FROM g JOIN tx USING (device_id))")

_GRADE = "CASE WHEN {0} > 80 THEN 'excellent' WHEN {0} > 60 THEN 'good' ELSE 'poor' END"

TX_HEALTH_SQL = (f"WITH {_HEALTH}, b AS (SELECT device_id, grain, period, score, "
                 f"{_GRADE.format('score')} AS grade FROM d) "
                 + change("b", ["device_id"], "score",
                          ["device_id", "grain", "period", "score", "grade"]))

TX_FLEET_HEALTH_SQL = (
    f"WITH {_HEALTH}, fb AS (SELECT asset_type, model, location, section, grain, period, "
    f"avg(score) AS score FROM d GROUP BY ALL), "
    f"b AS (SELECT *, {_GRADE.format('score')} AS grade, floor(score) AS whole FROM fb) "
    + change("b", _BUS, "whole", _BUS + ["grain", "period", "score", "grade"]))

_ALARMS = (f"{_TX}, raw AS (SELECT DISTINCT device_id, seq, variable, level, event_time "
           f"FROM signal_history WHERE value = 1), "
           f"a AS (SELECT raw.device_id, asset_type, model, location, variable, level, grain, period "
           f"FROM raw JOIN tx USING (device_id), {grains()})")

TX_ALARM_PROFILE_SQL = f"WITH {_ALARMS}, " + profile("a", ["device_id", "grain", "period"])
TX_FLEET_ALARM_PROFILE_SQL = f"WITH {_ALARMS}, " + profile("a", _SITE + ["grain", "period"])

_FEEDER = ("fh AS (SELECT DISTINCT device_id, event_time, seq, a_phase_current, b_phase_current, "
           "c_phase_current, ab_line_voltage, bc_line_voltage, ca_line_voltage, positive_active "
           "FROM mv_history)")


def _feeder(keys: str, source: str) -> str:
    return (f"SELECT device_id, {keys}, "
            f"(avg(a_phase_current) + avg(b_phase_current) + avg(c_phase_current)) / 3 AS cur, "
            f"(avg(ab_line_voltage) + avg(bc_line_voltage) + avg(ca_line_voltage)) / 3 AS volt, "
            f"max(positive_active) - min(positive_active) AS fe, "
            f"greatest(max(a_phase_current), max(b_phase_current), max(c_phase_current)) AS max_current, "
            f"least(min(a_phase_current), min(b_phase_current), min(c_phase_current)) AS min_current "
            f"FROM {source} GROUP BY ALL")


_LOAD_MONTH = (f"{_TX}, {_FEEDER}, fm AS ({_feeder(month() + ' AS period', 'fh')}), "
               f"lm AS (SELECT tx.device_id, asset_type, section, period, cur AS current, volt AS voltage, "
               f"cur * volt AS load FROM fm JOIN tx ON tx.parent_id = fm.device_id)")

TX_LOAD_MONTH_SQL = f"WITH {_LOAD_MONTH} SELECT device_id, period, current, voltage, load FROM lm"

_SUPPLY = (f"{_TX}, {_FEEDER}, fp AS ({_feeder('grain, period', f'fh, {grains()}')}), "
           f"lh AS (SELECT DISTINCT device_id, event_time, seq, active_electric_degree FROM lv_history), "
           f"lc AS (SELECT device_id, grain, period, max(active_electric_degree) - min(active_electric_degree) AS rng "
           f"FROM lh, {grains()} GROUP BY ALL), "
           f"kids AS (SELECT a.parent_id AS tx_id, grain, period, sum(rng) AS ce FROM lc "
           f"JOIN assets a USING (device_id) WHERE a.parent_id IS NOT NULL GROUP BY ALL), "
           f"sp AS (SELECT tx.device_id, asset_type, model, location, section, fp.grain, fp.period, "
           f"cur * volt AS load, {rated_kva('tx.rating')} AS kva, fe - coalesce(kids.ce, 0.0) AS loss, "
           f"cur, max_current, min_current "
           f"FROM fp JOIN tx ON tx.parent_id = fp.device_id LEFT JOIN kids ON kids.tx_id = tx.device_id "
           f"AND kids.grain = fp.grain AND kids.period = fp.period), "
           f"s2 AS (SELECT *, load / kva AS load_ratio, loss / kva AS loss_ratio, "
           f"CASE WHEN loss / kva > 0.1 THEN 'attention' ELSE 'reasonable' END AS label FROM sp)")

TX_SUPPLY_SQL = (f"WITH {_SUPPLY} SELECT device_id, grain, period, load, load_ratio, loss, "
                 f"loss_ratio, label FROM s2")

TX_SUPPLY_CHANGE_SQL = (f"WITH {_SUPPLY} "
                        + change("s2", ["device_id"], "loss",
                                 ["device_id", "grain", "period", "loss", "loss_ratio", "label"]))

TX_FLEET_SUPPLY_SQL = (
    f"WITH {_SUPPLY}, fs AS (SELECT asset_type, section, grain, period, avg(load) AS load, "
    f"avg(load_ratio) AS load_ratio, avg(loss) AS loss, avg(loss_ratio) AS loss_ratio FROM s2 GROUP BY ALL) "
    + change("fs", _CLASS, "loss", _CLASS + ["grain", "period", "load", "load_ratio", "loss",
                                             "loss_ratio"]))

TX_TOP3_LOAD_SQL = (
    f"WITH {_SUPPLY}, rk AS (SELECT asset_type, section, grain, period, device_id, "
    f"row_number() OVER (PARTITION BY asset_type, section, grain, period ORDER BY load DESC, device_id) AS r "
    f"FROM s2 WHERE load IS NOT NULL) "
    f"SELECT asset_type, section, grain, period, "
    f"coalesce(max(device_id) FILTER (WHERE r = 1), '') AS top1, "
    f"coalesce(max(device_id) FILTER (WHERE r = 2), '') AS top2, "
    f"coalesce(max(device_id) FILTER (WHERE r = 3), '') AS top3 FROM rk GROUP BY ALL")

_LEDGER_Y = (f"{_TX}, lr AS (SELECT DISTINCT device_id, event_time, seq, "
             f"(a_phase_current + b_phase_current + c_phase_current) / 3 AS m FROM mv_history "
             f"WHERE (a_phase_current + b_phase_current + c_phase_current) IS NOT NULL), "
             f"lo AS (SELECT *, year({utc('event_time')}) AS y, quarter({utc('event_time')}) AS q, "
             f"row_number() OVER (PARTITION BY device_id, year({utc('event_time')}) ORDER BY event_time, seq) AS rn, "
             f"lead(event_time) OVER (PARTITION BY device_id, year({utc('event_time')}) ORDER BY event_time, seq) AS nt FROM lr), "
             f"ls AS (SELECT *, CASE WHEN rn = 1 THEN m > 1 ELSE m >= 1 END AS running, "
             f"CASE WHEN nt IS NOT NULL THEN CAST(floor((epoch_us(nt) - epoch_us(event_time)) / 60000000) AS BIGINT) END AS gap FROM lo), "
             f"uq AS (SELECT device_id, y, q, coalesce(sum(gap) FILTER (WHERE running), 0) AS run_min, "
             f"coalesce(sum(gap) FILTER (WHERE NOT running), 0) AS down_min FROM ls GROUP BY ALL), "
             f"u0 AS (SELECT device_id, 'quarter' AS grain, CAST(y AS VARCHAR) || '-' || CAST(q AS VARCHAR) AS period, "
             f"run_min / 60.0 AS run_hours, down_min / 60.0 AS down_hours FROM uq UNION ALL "
             f"SELECT device_id, 'year', CAST(y AS VARCHAR), sum(run_min) / 60.0, sum(down_min) / 60.0 FROM uq GROUP BY device_id, y), "
             f"u AS (SELECT tx.device_id, asset_type, section, grain, period, run_hours, down_hours, "
             f"run_hours / CASE WHEN grain = 'quarter' THEN 2160.0 ELSE 8760.0 END AS utilisation "
             f"FROM u0 JOIN tx ON tx.parent_id = u0.device_id)")

TX_UTILISATION_SQL = (f"WITH {_LEDGER_Y} "
                      + change("u", ["device_id"], "run_hours",
                               ["device_id", "grain", "period", "run_hours", "down_hours",
                                "utilisation"]))

TX_FLEET_UTILISATION_SQL = (
    f"WITH {_LEDGER_Y}, fu AS (SELECT asset_type, section, grain, period, sum(run_hours) AS run_hours, "
    f"sum(down_hours) AS down_hours, avg(utilisation) AS utilisation FROM u GROUP BY ALL) "
    + change("fu", _CLASS, "run_hours", _CLASS + ["grain", "period", "run_hours", "down_hours",
                                                  "utilisation"]))

TX_USAGE_STATS_SQL = (
    f"WITH {_LOAD_MONTH}, mg AS (SELECT device_id, lm.period AS mon, load, grain, gp.period FROM lm, "
    f"(VALUES ('quarter', substr(lm.period, 1, 4) || '-' || CAST((CAST(substr(lm.period, 6, 2) AS INT) + 2) // 3 AS VARCHAR)), "
    f"('year', substr(lm.period, 1, 4))) AS gp(grain, period)), "
    f"mx AS (SELECT device_id, grain, period, arg_min(mon, (load, mon)) AS min_month, "
    f"arg_min(mon, (-load, mon)) AS max_month FROM mg WHERE load IS NOT NULL GROUP BY ALL), "
    f"fp AS ({_feeder('grain, period', f'fh, {grains()}')}), "
    f"st AS (SELECT tx.device_id, grain, period, max_current, min_current, cur AS mean_current "
    f"FROM fp JOIN tx ON tx.parent_id = fp.device_id) "
    f"SELECT mx.device_id, mx.grain, mx.period, min_month, max_month, max_current, min_current, mean_current "
    f"FROM mx JOIN st USING (device_id, grain, period)")

_FAN_SEED = ("months AS (SELECT strftime(m, '%Y-%m') AS period, "
             "CAST(day(last_day(m)) * 1440 AS DOUBLE) AS run_min FROM "
             "generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS t(m))")


def fault_ledger_sql(devices: str, variable: str) -> str:
    """Reference SQL of a seeded monthly fault ledger for one status signal."""
    return (f"WITH dv AS ({devices}), {_FAN_SEED}, "
            f"sr AS (SELECT DISTINCT device_id, event_time, seq, value FROM signal_history "
            f"WHERE variable = '{variable}' AND value IS NOT NULL), "
            f"so AS (SELECT *, {month()} AS period, lead(event_time) OVER (PARTITION BY device_id, {month()} "
            f"ORDER BY event_time, seq) AS nt FROM sr), "
            f"mv AS (SELECT device_id, period, sum(CASE WHEN value = 1 AND nt IS NOT NULL THEN "
            f"(epoch_us(nt) - epoch_us(event_time)) / 60000000.0 END) AS down, "
            f"arg_max(value, (event_time, seq)) AS st FROM so GROUP BY ALL) "
            f"SELECT dv.device_id, months.period, months.run_min - coalesce(mv.down, 0.0) AS run_min, "
            f"coalesce(mv.down, 0.0) AS down_min, CAST(coalesce(mv.st, 0) AS INTEGER) AS status "
            f"FROM dv CROSS JOIN months LEFT JOIN mv ON mv.device_id = dv.device_id AND mv.period = months.period")


TX_FAN_LEDGER_SQL = fault_ledger_sql(
    "SELECT device_id FROM assets WHERE asset_type = 'Transformer'", "FanOperationStatus")

FAULT_LEDGER_SEED_SQL = (
    f"WITH {_FAN_SEED} SELECT device_id, period, run_min, 0.0 AS down_min, 0 AS status FROM assets "
    f"CROSS JOIN months WHERE asset_type = 'Transformer' OR asset_type = 'ATS' "
    f"OR asset_type LIKE 'LV Switchgear%'")


def _fan_runtime(keys: list[str], extra: str) -> str:
    k = ", ".join(keys)
    inner = TX_FAN_LEDGER_SQL[len("WITH "):]
    final_select = inner[inner.index("SELECT dv.device_id"):]
    ctes = inner[:inner.index("SELECT dv.device_id")].rstrip().rstrip(",")
    return (f"WITH {ctes}, led AS ({final_select}), {_TX}, "
            f"lg AS (SELECT led.device_id, led.run_min, tx.asset_type, tx.model, tx.location, tx.section, "
            f"tx.rating, grain, gp.period FROM led JOIN tx USING (device_id), "
            f"(VALUES ('quarter', substr(led.period, 1, 4) || '-' || CAST((CAST(substr(led.period, 6, 2) AS INT) + 2) // 3 AS VARCHAR)), "
            f"('year', substr(led.period, 1, 4))) AS gp(grain, period)), "
            f"fr AS (SELECT {k}, grain, period, sum(run_min) AS run_min FROM lg GROUP BY ALL) "
            + change("fr", keys, "run_min", keys + ["grain", "period", "run_min"]) + extra)


TX_FAN_RUNTIME_SQL = _fan_runtime(["device_id"], "")
TX_FLEET_FAN_RUNTIME_SQL = _fan_runtime(_BUS + ["rating"], "")

TX_FLEET_USAGE_STATS_SQL = (
    f"WITH {_LOAD_MONTH}, mg AS (SELECT device_id, asset_type, section, lm.period AS mon, load, grain, gp.period "
    f"FROM lm, (VALUES ('quarter', substr(lm.period, 1, 4) || '-' || CAST((CAST(substr(lm.period, 6, 2) AS INT) + 2) // 3 AS VARCHAR)), "
    f"('year', substr(lm.period, 1, 4))) AS gp(grain, period)), "
    f"cx AS (SELECT asset_type, section, grain, period, arg_min(mon, (load, mon, device_id)) AS min_month, "
    f"arg_min(mon, (-load, mon, device_id)) AS max_month FROM mg WHERE load IS NOT NULL GROUP BY ALL), "
    f"dx AS (SELECT device_id, grain, period FROM mg WHERE load IS NOT NULL GROUP BY ALL), "
    f"fp AS ({_feeder('grain, period', f'fh, {grains()}')}), "
    f"st AS (SELECT tx.device_id, tx.asset_type, tx.section, grain, period, max_current, min_current, cur AS mean_current "
    f"FROM fp JOIN tx ON tx.parent_id = fp.device_id), "
    f"cs AS (SELECT asset_type, section, grain, period, max(max_current) AS max_current, min(min_current) AS min_current, "
    f"avg(mean_current) AS mean_current FROM st JOIN dx USING (device_id, grain, period) GROUP BY ALL) "
    f"SELECT cx.*, max_current, min_current, mean_current FROM cx JOIN cs USING (asset_type, section, grain, period)")
