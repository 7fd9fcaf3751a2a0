"""Reference SQL (DuckDB) of the live-state and history jobs, used by the tests."""

from __future__ import annotations

from switchyard.functions.metrics import LV_METRICS, MV_METRICS
from switchyard.plans.mv_sql import MV_RUN_LEDGER_MONTH_SQL, MV_RUN_LEDGER_QUARTER_SQL
from switchyard.plans.sqlparts import month

_MV_COLS = ", ".join(["device_id", "event_time", "seq", *MV_METRICS])
_LV_COLS = ", ".join(["device_id", "event_time", "seq", *LV_METRICS])

MV_LATEST_READINGS_SQL = (f"SELECT {_MV_COLS} FROM mv_history QUALIFY row_number() OVER "
                          f"(PARTITION BY device_id ORDER BY event_time DESC, seq DESC) = 1")
CURRENT_STATE_SNAPSHOT_SYNC_SQL = MV_LATEST_READINGS_SQL
LV_LATEST_READINGS_SQL = (f"SELECT {_LV_COLS} FROM lv_history QUALIFY row_number() OVER "
                          f"(PARTITION BY device_id ORDER BY event_time DESC, seq DESC) = 1")
LATEST_SIGNAL_STATE_SQL = (
    "SELECT device_id, variable, value, level, event_time, seq FROM signal_history QUALIFY "
    "row_number() OVER (PARTITION BY device_id, variable ORDER BY event_time DESC, seq DESC) = 1")

_PEN = "CASE {0} WHEN 1 THEN 40 WHEN 2 THEN 10 ELSE 5 END"
_FLOOR = "CASE {0} WHEN 1 THEN 0 WHEN 2 THEN 70 ELSE 80 END"

# A sequential fold, one recursion step per signal row.
LIVE_HEALTH_SCORE_SQL = (
    "WITH RECURSIVE r AS (SELECT DISTINCT device_id, event_time, seq, variable, value, level "
    "FROM signal_history WHERE level IS NOT NULL AND value IS NOT NULL), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time, seq, variable) AS rn FROM r), "
    "f0 AS (SELECT device_id, min(rn) AS rn FROM o WHERE value = 1 GROUP BY device_id), "
    "fold(device_id, rn, score, worst) AS ("
    f"SELECT o.device_id, o.rn, 100 - {_PEN.format('o.level')}, o.level FROM o JOIN f0 USING (device_id, rn) "
    "UNION ALL "
    f"SELECT o.device_id, o.rn, greatest(fold.score + CASE WHEN o.value = 1 THEN -1 ELSE 1 END * "
    f"{_PEN.format('least(fold.worst, o.level)')}, {_FLOOR.format('least(fold.worst, o.level)')}), "
    "least(fold.worst, o.level) FROM fold JOIN o ON o.device_id = fold.device_id AND o.rn = fold.rn + 1) "
    "SELECT fold.device_id, CAST(fold.score AS INTEGER) AS score, CAST(fold.worst AS INTEGER) AS worst_level, "
    "o.variable, o.value, o.event_time FROM fold JOIN o USING (device_id, rn) "
    "QUALIFY row_number() OVER (PARTITION BY fold.device_id ORDER BY fold.rn DESC) = 1")

MV_RUN_LEDGER_MONTH_SQL = MV_RUN_LEDGER_MONTH_SQL
MV_RUN_LEDGER_QUARTER_SQL = MV_RUN_LEDGER_QUARTER_SQL

ATS_SIGNAL_LEDGER_SQL = (
    "WITH r AS (SELECT DISTINCT device_id, variable, event_time, seq, value FROM signal_history "
    "WHERE variable IN ('ATSQuickBreak', 'ATSSwitchPosition') AND value IS NOT NULL), "
    "o AS (SELECT *, lead(event_time) OVER (PARTITION BY device_id, variable ORDER BY event_time, seq) AS nt FROM r) "
    "SELECT device_id, "
    "coalesce(sum((epoch_us(nt) - epoch_us(event_time)) / 3600000000.0) FILTER (WHERE variable = 'ATSQuickBreak' AND value = 0 AND nt IS NOT NULL), 0.0) AS run_hours, "
    "coalesce(sum((epoch_us(nt) - epoch_us(event_time)) / 3600000000.0) FILTER (WHERE variable = 'ATSQuickBreak' AND value = 1 AND nt IS NOT NULL), 0.0) AS down_hours, "
    "count(*) FILTER (WHERE variable = 'ATSSwitchPosition' AND value = 0 AND nt IS NOT NULL) AS off_count, "
    "count(*) FILTER (WHERE variable = 'ATSSwitchPosition' AND value = 1 AND nt IS NOT NULL) AS on_count "
    "FROM o GROUP BY device_id")

LIVENESS_MERGE_SQL = (
    "WITH r AS (SELECT DISTINCT device_id, event_time, seq, variable, value FROM signal_history "
    "WHERE variable IN ('LifeBit1', 'LifeBit2') AND value IS NOT NULL), "
    "o AS (SELECT *, last_value(CASE WHEN variable = 'LifeBit1' THEN value END IGNORE NULLS) OVER w AS b1, "
    "last_value(CASE WHEN variable = 'LifeBit2' THEN value END IGNORE NULLS) OVER w AS b2 FROM r "
    "WINDOW w AS (PARTITION BY device_id ORDER BY event_time, seq, variable ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT device_id, event_time, seq, CAST(b1 | b2 AS INTEGER) AS life_bit FROM o "
    "WHERE b1 IS NOT NULL AND b2 IS NOT NULL")

SIGNAL_CLEAR_RUNS_SQL = (
    "WITH r AS (SELECT DISTINCT device_id, event_time, seq, variable, value FROM signal_history "
    "WHERE value IS NOT NULL), "
    "o AS (SELECT *, sum(CASE WHEN value = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY device_id "
    "ORDER BY event_time, seq, variable ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "- CASE WHEN value = 1 THEN 1 ELSE 0 END AS seg FROM r), "
    "mk AS (SELECT device_id, seg, seq AS marker_seq, event_time AS marker_time FROM o WHERE value = 1), "
    "it AS (SELECT device_id, seg, CAST(count(*) AS INTEGER) AS n, "
    "string_agg(variable, ' ' ORDER BY event_time, seq, variable) AS items FROM o WHERE value <> 1 GROUP BY ALL) "
    "SELECT mk.device_id, marker_seq, marker_time, n, items FROM mk JOIN it USING (device_id, seg)")

SIGNAL_KEYED_LISTS_SQL = (
    "WITH r AS (SELECT DISTINCT device_id, event_time, seq, variable, value FROM signal_history) "
    "SELECT device_id, list(variable || '=' || coalesce(CAST(value AS VARCHAR), 'null') "
    "ORDER BY event_time DESC, seq DESC, variable DESC) AS items FROM r GROUP BY device_id")


def _count_window(table: str, value: str) -> str:
    return (f"WITH r AS (SELECT DISTINCT * FROM {table}), "
            f"o AS (SELECT *, (row_number() OVER (PARTITION BY device_id ORDER BY event_time, seq) - 1) // 3 + 1 AS window_no FROM r) "
            f"SELECT device_id, CAST(window_no AS BIGINT) AS window_no, min(event_time) AS event_time, "
            f"arg_min(seq, (event_time, seq)) AS seq, {value} AS value FROM o GROUP BY device_id, window_no "
            f"HAVING count(*) = 3")


MV_POWER_COUNT_WINDOW_SUM_SQL = _count_window("mv_history", "sum(active_power)")
MV_CURRENT_COUNT_WINDOW_AVG_SQL = _count_window("mv_history", "avg(a_phase_current)")
LV_OPERATIONS_COUNT_WINDOW_INT_AVG_SQL = _count_window(
    "lv_history", "CAST(trunc(coalesce(sum(operation_number), 0) / 3) AS BIGINT)")

MV_HISTORY_DEDUP_SQL = ("SELECT * FROM mv_history QUALIFY row_number() OVER "
                        "(PARTITION BY device_id, event_time ORDER BY seq) = 1")

SIGNAL_COUNTS_RANGE_SQL = (
    "SELECT device_id, count(*) AS n FROM signal_history WHERE event_time >= TIMESTAMPTZ "
    "'2024-01-01 00:00:00+00' AND event_time <= TIMESTAMPTZ '2024-01-31 23:59:59+00' GROUP BY device_id")

READINGS_ABOVE_LIMIT_SQL = ("SELECT device_id, event_time, seq, phase_l1_l2_voltage AS value "
                            "FROM lv_history WHERE phase_l1_l2_voltage > 440.0")

HISTORY_RANGE_SCAN_SQL = (
    "SELECT device_id, event_time, seq, a_phase_current, b_phase_current, c_phase_current "
    "FROM mv_history WHERE event_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' "
    "AND event_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'")

REPORT_PERIOD_REPLACE_SQL = (
    f"WITH r AS (SELECT DISTINCT s.device_id, seq, variable, event_time FROM signal_history s "
    f"JOIN assets a ON a.device_id = s.device_id AND a.asset_type = 'MV Switchgear' WHERE value = 1) "
    f"SELECT device_id, {month()} AS period, count(*) AS n FROM r GROUP BY ALL")
