"""Reference SQL (DuckDB) of the MV switchgear reports, used by the tests."""

from __future__ import annotations

from switchyard.plans.sqlparts import (LEVEL_FLAGS, change, grains, month, profile,
                                       rated_amps, score, utc)

_MV = ("mv AS (SELECT device_id, asset_type, trim(model) AS model, location, section, rating, "
       "score_weight, load_weight FROM assets WHERE asset_type = 'MV Switchgear')")
_SITE = ["asset_type", "model", "location"]
_BUS = _SITE + ["section"]

_MONTHLY = (f"{_MV}, s AS (SELECT device_id, {month()} AS period, level FROM signal_history "
            f"WHERE value = 1 AND level IS NOT NULL), "
            f"g AS (SELECT device_id, period, {LEVEL_FLAGS} FROM s JOIN mv USING (device_id) "
            f"GROUP BY device_id, period), "
            f"ms AS (SELECT g.device_id, period, {score()} AS score, score_weight, asset_type, "
            f"model, location FROM g JOIN mv USING (device_id))")

MV_HEALTH_MONTH_SQL = f"WITH {_MONTHLY} SELECT * FROM ms"

_STAGED_DEVICE = (f"{_MONTHLY}, qs AS (SELECT device_id, asset_type, model, location, "
                  f"substr(period, 1, 4) || '-' || CAST((CAST(substr(period, 6, 2) AS INT) + 2) // 3 AS VARCHAR) AS q, "
                  f"score FROM ms), "
                  f"qd AS (SELECT device_id, asset_type, model, location, q, CAST(floor(avg(score)) AS INT) AS score "
                  f"FROM qs GROUP BY ALL), "
                  f"yd AS (SELECT device_id, asset_type, model, location, substr(q, 1, 4) AS y, "
                  f"CAST(floor(avg(score)) AS INT) AS score FROM qd GROUP BY ALL), "
                  f"dp AS (SELECT device_id, asset_type, model, location, 'quarter' AS grain, q AS period, score FROM qd "
                  f"UNION ALL SELECT device_id, asset_type, model, location, 'year', y, score FROM yd)")

MV_HEALTH_SQL = (f"WITH {_STAGED_DEVICE} "
                 + change("dp", ["device_id"], "score", ["device_id", "grain", "period", "score"]))

_FLEET_MONTH = (f"{_MONTHLY}, fm AS (SELECT asset_type, model, location, period, "
                f"sum(score * coalesce(score_weight, 0.0)) AS score FROM ms GROUP BY ALL)")

MV_FLEET_HEALTH_MONTH_SQL = f"WITH {_FLEET_MONTH} SELECT * FROM fm"

MV_FLEET_HEALTH_SQL = (
    f"WITH {_FLEET_MONTH}, fq AS (SELECT asset_type, model, location, "
    f"substr(period, 1, 4) || '-' || CAST((CAST(substr(period, 6, 2) AS INT) + 2) // 3 AS VARCHAR) AS q, "
    f"avg(score) AS score FROM fm GROUP BY ALL), "
    f"fy AS (SELECT asset_type, model, location, substr(q, 1, 4) AS y, avg(score) AS score FROM fq GROUP BY ALL), "
    f"fp AS (SELECT asset_type, model, location, 'quarter' AS grain, q AS period, score FROM fq "
    f"UNION ALL SELECT asset_type, model, location, 'year', y, score FROM fy) "
    + change("fp", _SITE, "score", _SITE + ["grain", "period", "score"]))

MV_FLEET_HEALTH_GRADES_SQL = (
    f"WITH {_STAGED_DEVICE} SELECT asset_type, model, location, grain, period, "
    f"count(*) FILTER (WHERE score > 80 AND score <= 100) AS excellent, "
    f"count(*) FILTER (WHERE score > 60 AND score <= 80) AS good, "
    f"count(*) FILTER (WHERE NOT (score > 60 AND score <= 100)) AS poor FROM dp GROUP BY ALL")

_ALARMS = (f"{_MV}, raw AS (SELECT DISTINCT device_id, seq, variable, level, event_time "
           f"FROM signal_history WHERE value = 1), "
           f"a AS (SELECT raw.device_id, asset_type, model, location, variable, level, grain, period "
           f"FROM raw JOIN mv USING (device_id), {grains()})")

MV_ALARM_PROFILE_SQL = f"WITH {_ALARMS}, " + profile("a", ["device_id", "grain", "period"])
MV_FLEET_ALARM_PROFILE_SQL = f"WITH {_ALARMS}, " + profile("a", _SITE + ["grain", "period"])


def _readings(columns: str) -> str:
    return (f"{_MV}, h AS (SELECT DISTINCT device_id, event_time, seq, {columns} FROM mv_history), "
            f"r AS (SELECT h.*, asset_type, model, location, section, rating, load_weight "
            f"FROM h JOIN mv USING (device_id))")


def _bucket(hours: int) -> str:
    return (f"strftime(date_trunc('day', {utc('event_time')}) + "
            f"INTERVAL (CAST(floor(hour({utc('event_time')}) / {hours}) * {hours} AS INT)) HOUR + "
            f"INTERVAL ({hours * 3600 - 1}) SECOND, '%Y-%m-%d %H:%M:%S')")


MV_VOLTAGE_CONDITION_SQL = (
    f"WITH {_readings('ab_line_voltage, bc_line_voltage, ca_line_voltage')} "
    f"SELECT asset_type, model, location, section, {_bucket(8)} AS bucket, "
    f"(avg(ab_line_voltage) + avg(bc_line_voltage) + avg(ca_line_voltage)) / 3 AS voltage "
    f"FROM r GROUP BY ALL")

MV_POWER_FACTOR_SQL = (
    f"WITH {_readings('active_power, reactive_power')}, "
    f"g AS (SELECT asset_type, model, location, section, {_bucket(6)} AS bucket, "
    f"avg(active_power) AS p, avg(reactive_power) AS q FROM r GROUP BY ALL) "
    f"SELECT asset_type, model, location, section, bucket, "
    f"CASE WHEN p + q = 0 THEN NULL ELSE p / (p + q) END AS power_factor FROM g")

_TEMPS = [f"{p}_{s}_temperature" for p in "abc" for s in ("cable", "lower_arm", "upper_arm")]
MV_TEMPERATURE_SQL = (
    f"WITH {_readings(', '.join(_TEMPS))} SELECT device_id, {_bucket(8)} AS bucket, "
    + ", ".join(f"avg({t}) AS avg_{t}, max({t}) AS max_{t}" for t in _TEMPS)
    + " FROM r GROUP BY ALL")

_ENERGY = (f"{_readings('positive_active, positive_reactive')}, "
           f"e AS (SELECT device_id, asset_type, model, location, section, grain, period, "
           f"max(positive_active) - min(positive_active) AS active, "
           f"max(positive_reactive) - min(positive_reactive) AS reactive FROM r, {grains()} GROUP BY ALL), "
           f"et AS (SELECT *, active + reactive AS total FROM e)")

MV_ENERGY_SQL = (
    f"WITH {_ENERGY}, b AS (SELECT device_id, grain, period, active, reactive, total, "
    f"reactive / (total + 0.01) AS share, CASE WHEN reactive / (total + 0.01) > 0.1 THEN 'attention' "
    f"ELSE 'reasonable' END AS label FROM et) "
    + change("b", ["device_id"], "total",
             ["device_id", "grain", "period", "active", "reactive", "total", "share", "label"]))

MV_FLEET_ENERGY_SQL = (
    f"WITH {_ENERGY}, fb AS (SELECT asset_type, model, location, section, grain, period, "
    f"avg(active) AS active, avg(reactive) AS reactive, avg(total) AS total FROM et GROUP BY ALL), "
    f"b AS (SELECT *, CASE WHEN total = 0 THEN NULL ELSE reactive / total END AS share, "
    f"CASE WHEN (CASE WHEN total = 0 THEN NULL ELSE reactive / total END) > 0.1 THEN 'attention' "
    f"ELSE 'reasonable' END AS label FROM fb) "
    + change("b", _BUS, "total", _BUS + ["grain", "period", "active", "reactive", "total",
                                        "share", "label"]))

_LOAD = (f"{_readings('a_phase_current, b_phase_current, c_phase_current')}, "
         f"lc AS (SELECT device_id, asset_type, model, location, rating, load_weight, grain, period, "
         f"(avg(a_phase_current) + avg(b_phase_current) + avg(c_phase_current)) / 3 AS cur "
         f"FROM r, {grains()} GROUP BY ALL), "
         f"l AS (SELECT *, cur / {rated_amps()} AS load_factor FROM lc)")

MV_LOAD_FACTOR_SQL = (f"WITH {_LOAD} "
                      + change("l", ["device_id"], "load_factor",
                               ["device_id", "grain", "period", "load_factor"]))

MV_FLEET_LOAD_FACTOR_SQL = (
    f"WITH {_LOAD}, fl AS (SELECT asset_type, model, location, grain, period, "
    f"sum(coalesce(load_factor * load_weight, 0.0)) AS load_factor FROM l GROUP BY ALL) "
    + change("fl", _SITE, "load_factor", _SITE + ["grain", "period", "load_factor"]))

MV_FLEET_LOAD_GRADES_SQL = (
    f"WITH {_LOAD} SELECT asset_type, model, location, grain, period, "
    f"count(*) FILTER (WHERE load_factor > 0.8 AND load_factor <= 0.9) AS excellent, "
    f"count(*) FILTER (WHERE NOT coalesce(load_factor > 0.8 AND load_factor <= 1, false)) AS good, "
    f"count(*) FILTER (WHERE load_factor > 0.9 AND load_factor <= 1) AS poor FROM l GROUP BY ALL")


def _ledger(scope: str, mv_only: bool = True) -> str:
    """Rows with running state and whole-minute gap; scope is 'year' or 'month'."""
    part = f"year({utc('event_time')})" if scope == "year" else month()
    join = "JOIN mv USING (device_id)" if mv_only else ""
    return (f"{_MV}, lr AS (SELECT DISTINCT h.device_id, event_time, seq, "
            f"(a_phase_current + b_phase_current + c_phase_current) / 3 AS m FROM mv_history h "
            f"{join} WHERE (a_phase_current + b_phase_current + c_phase_current) IS NOT NULL), "
            f"lo AS (SELECT *, {part} AS scope, year({utc('event_time')}) AS y, quarter({utc('event_time')}) AS q, "
            f"{month()} AS mon, "
            f"row_number() OVER (PARTITION BY device_id, {part} ORDER BY event_time, seq) AS rn, "
            f"lead(event_time) OVER (PARTITION BY device_id, {part} ORDER BY event_time, seq) AS nt FROM lr), "
            f"ls AS (SELECT *, CASE WHEN rn = 1 THEN m > 1 ELSE m >= 1 END AS running, "
            f"CASE WHEN nt IS NOT NULL THEN CAST(floor((epoch_us(nt) - epoch_us(event_time)) / 60000000) AS BIGINT) END AS gap "
            f"FROM lo)")


_UTIL = (f"{_ledger('year')}, uq AS (SELECT device_id, y, q, "
         f"coalesce(sum(gap) FILTER (WHERE running), 0) AS run_min FROM ls GROUP BY ALL), "
         f"u0 AS (SELECT device_id, 'quarter' AS grain, CAST(y AS VARCHAR) || '-' || CAST(q AS VARCHAR) AS period, "
         f"run_min / 60.0 AS run_hours FROM uq UNION ALL "
         f"SELECT device_id, 'year', CAST(y AS VARCHAR), sum(run_min) / 60.0 FROM uq GROUP BY device_id, y), "
         f"u AS (SELECT u0.*, run_hours / CASE WHEN grain = 'quarter' THEN 2160.0 ELSE 8760.0 END AS utilisation, "
         f"asset_type, model, location FROM u0 JOIN mv USING (device_id))")

MV_UTILISATION_SQL = (f"WITH {_UTIL} "
                      + change("u", ["device_id"], "run_hours",
                               ["device_id", "grain", "period", "run_hours", "utilisation"]))

MV_FLEET_UTILISATION_SQL = (
    f"WITH {_UTIL}, fu AS (SELECT asset_type, model, location, grain, period, "
    f"sum(run_hours) AS run_hours, avg(utilisation) AS utilisation FROM u GROUP BY ALL) "
    + change("fu", _SITE, "run_hours", _SITE + ["grain", "period", "run_hours", "utilisation"]))

MV_FLEET_UTILISATION_GRADES_SQL = (
    f"WITH {_UTIL} SELECT asset_type, model, location, grain, period, "
    f"count(*) FILTER (WHERE utilisation > 0.8 AND utilisation <= 1) AS excellent, "
    f"count(*) FILTER (WHERE utilisation > 0.6 AND utilisation <= 0.8) AS good, "
    f"count(*) FILTER (WHERE NOT (utilisation > 0.6 AND utilisation <= 1)) AS poor FROM u GROUP BY ALL")

_MONTH_RUN = (f"{_ledger('month')}, mr AS (SELECT device_id, mon, "
              f"coalesce(sum(gap) FILTER (WHERE running), 0) AS run_min FROM ls GROUP BY ALL), "
              f"mg AS (SELECT device_id, mon, run_min, grain, period FROM mr, "
              f"(VALUES ('quarter', substr(mon, 1, 4) || '-' || CAST((CAST(substr(mon, 6, 2) AS INT) + 2) // 3 AS VARCHAR)), "
              f"('year', substr(mon, 1, 4))) AS gp(grain, period))")

MV_USAGE_STATS_SQL = (
    f"WITH {_MONTH_RUN}, mx AS (SELECT device_id, grain, period, arg_min(mon, (run_min, mon)) AS min_month, "
    f"arg_min(mon, (-run_min, mon)) AS max_month FROM mg GROUP BY ALL), "
    f"h2 AS (SELECT DISTINCT h.device_id, event_time, seq, a_phase_current, b_phase_current, c_phase_current "
    f"FROM mv_history h JOIN mv USING (device_id)), "
    f"cs AS (SELECT device_id, grain, period, greatest(max(a_phase_current), max(b_phase_current), max(c_phase_current)) AS max_current, "
    f"least(min(a_phase_current), min(b_phase_current), min(c_phase_current)) AS min_current, "
    f"(avg(a_phase_current) + avg(b_phase_current) + avg(c_phase_current)) / 3 AS mean_current "
    f"FROM h2, {grains()} GROUP BY ALL) "
    f"SELECT mx.device_id, mx.grain, mx.period, min_month, max_month, max_current, min_current, mean_current "
    f"FROM mx JOIN cs USING (device_id, grain, period)")

MV_RUN_LEDGER_MONTH_SQL = (
    f"WITH {_ledger('month', False)} SELECT device_id, mon AS period, "
    f"CAST(coalesce(sum(gap) FILTER (WHERE running), 0) AS BIGINT) AS run_min, "
    f"CAST(coalesce(sum(gap) FILTER (WHERE NOT running), 0) AS BIGINT) AS down_min, "
    f"CAST(arg_max(CASE WHEN running THEN 0 ELSE 1 END, (event_time, seq)) AS INTEGER) AS status, "
    f"max(event_time) AS last_time FROM ls GROUP BY device_id, mon")

MV_RUN_LEDGER_QUARTER_SQL = (
    f"WITH {_ledger('year', False)} SELECT device_id, CAST(y AS INTEGER) AS year, "
    + ", ".join(f"CAST(coalesce(sum(gap) FILTER (WHERE running AND q = {n}), 0) AS BIGINT) AS run_min_q{n}, "
                f"CAST(coalesce(sum(gap) FILTER (WHERE NOT running AND q = {n}), 0) AS BIGINT) AS down_min_q{n}"
                for n in (1, 2, 3, 4))
    + ", CAST(arg_max(CASE WHEN running THEN 0 ELSE 1 END, (event_time, seq)) AS INTEGER) AS status, "
    "arg_max(m, (event_time, seq)) AS last_current FROM ls GROUP BY device_id, y")


MV_MOST_ALARMS_SQL = (
    f"WITH {_ALARMS}, pd AS (SELECT asset_type, model, location, grain, period, level, device_id, "
    f"count(*) AS n FROM a WHERE level IS NOT NULL GROUP BY ALL) "
    f"SELECT asset_type, model, location, grain, period, CAST(level AS INTEGER) AS level, "
    f"arg_min(device_id, (-n, device_id)) AS device_id, CAST(arg_min(n, (-n, device_id)) AS BIGINT) AS n "
    f"FROM pd GROUP BY ALL")

MV_FLEET_USAGE_STATS_SQL = (
    f"WITH {_MONTH_RUN}, mb AS (SELECT mg.*, asset_type, model, location, section FROM mg JOIN mv USING (device_id)), "
    f"mx AS (SELECT asset_type, model, location, section, grain, period, "
    f"arg_min(mon, (run_min, mon, device_id)) AS min_month, arg_min(mon, (-run_min, mon, device_id)) AS max_month "
    f"FROM mb GROUP BY ALL), "
    f"h2 AS (SELECT DISTINCT h.device_id, event_time, seq, a_phase_current, b_phase_current, c_phase_current "
    f"FROM mv_history h JOIN mv USING (device_id)), "
    f"cs AS (SELECT device_id, grain, period, greatest(max(a_phase_current), max(b_phase_current), max(c_phase_current)) AS max_current, "
    f"least(min(a_phase_current), min(b_phase_current), min(c_phase_current)) AS min_current, "
    f"(avg(a_phase_current) + avg(b_phase_current) + avg(c_phase_current)) / 3 AS mean_current "
    f"FROM h2, {grains()} GROUP BY ALL), "
    f"fs AS (SELECT asset_type, model, location, section, grain, period, max(max_current) AS max_current, "
    f"min(min_current) AS min_current, avg(mean_current) AS mean_current FROM cs JOIN mv USING (device_id) GROUP BY ALL) "
    f"SELECT mx.*, max_current, min_current, mean_current FROM mx "
    f"JOIN fs USING (asset_type, model, location, section, grain, period)")
