"""Reference SQL (DuckDB) of the closing jobs, used by the tests."""

from __future__ import annotations

from switchyard.plans.closing import MAINTAINED, MAINTENANCE_LIMITS

_LV = "(asset_type = 'ATS' OR asset_type LIKE 'LV Switchgear%')"

MAINTENANCE_OVERDUE_ALARMS_SQL = (
    "WITH s AS (SELECT DISTINCT device_id, finished_at FROM maintenance_log JOIN assets USING (device_id) "
    f"WHERE asset_type IN {MAINTAINED} AND lower(trim(kind)) IN ('commissioning', 'maintenance') "
    "AND finished_at <= '2025-07-01'), "
    "n AS (SELECT *, lead(finished_at) OVER (PARTITION BY device_id ORDER BY finished_at) AS cleared_at FROM s), "
    f"l(months, variable, level) AS (VALUES {', '.join(map(str, MAINTENANCE_LIMITS))}) "
    "SELECT device_id, finished_at + to_months(months) AS event_time, variable, 1 AS value, level, cleared_at FROM n, l "
    "WHERE event_time <= '2025-07-01' AND (cleared_at IS NULL OR cleared_at > event_time)")

FAULT_LEDGER_MONTH_CLOSE_SQL = (
    "WITH k AS (SELECT device_id, CASE WHEN asset_type = 'Transformer' THEN 'FanOperationStatus' ELSE 'GPI1' END AS variable "
    f"FROM assets WHERE asset_type = 'Transformer' OR {_LV}), "
    "r AS (SELECT DISTINCT device_id, event_time, seq, value FROM signal_history JOIN k USING (device_id, variable) "
    "WHERE value IS NOT NULL), "
    "i AS (SELECT device_id AS d, value, event_time AS s, coalesce(lead(event_time) OVER (PARTITION BY device_id "
    "ORDER BY event_time, seq), '2030-01-01') AS e FROM r), "
    "m AS (SELECT unnest(generate_series(TIMESTAMPTZ '2023-01-01', TIMESTAMPTZ '2025-06-01', INTERVAL 1 MONTH)) AS b), "
    "f AS (SELECT device_id, b, coalesce(sum(epoch_us(least(e, b + INTERVAL 1 MONTH)) - epoch_us(greatest(s, b))) FILTER (WHERE s IS NOT NULL) / 60000000.0, 0) "
    "AS down_min, coalesce(max(CAST(e >= b + INTERVAL 1 MONTH AS INTEGER)), 0) AS status FROM k CROSS JOIN m "
    "LEFT JOIN i ON d = device_id AND value = 1 AND s < b + INTERVAL 1 MONTH AND e > b GROUP BY ALL) "
    "SELECT device_id, strftime(b, '%Y-%m') AS period, epoch(b + INTERVAL 1 MONTH - b) / 60 - down_min AS run_min, down_min, status FROM f")


def _score(level_counts: str) -> str:
    one, two, three = (f"{level_counts}{k} > 0" for k in (1, 2, 3))
    return (f"CAST(greatest(100 - CASE WHEN {one} THEN 40 ELSE 0 END - CASE WHEN {two} THEN 10 ELSE 0 END "
            f"- CASE WHEN {three} THEN 5 ELSE 0 END, CASE WHEN {one} THEN 0 WHEN {two} THEN 70 WHEN {three} THEN 80 ELSE 100 END) AS INTEGER)")


QUARTER_CLOSE_REPORT_SQL = (
    "WITH r AS (SELECT DISTINCT device_id, event_time >= '2025-04-01' AS now, seq, variable, level FROM signal_history "
    "WHERE value = 1 AND event_time >= '2025-01-01' AND event_time < '2025-07-01'), "
    "c AS (SELECT device_id, " + ", ".join(f"count(*) FILTER (WHERE {w} AND level = {k}) AS {p}{k}"
                                           for w, p in (("now", "n"), ("NOT now", "p")) for k in (1, 2, 3)) + " FROM r GROUP BY ALL), "
    "e AS (SELECT device_id, 'mv' AS kind, max(positive_active) - min(positive_active) AS energy FROM mv_history "
    "WHERE event_time >= '2025-04-01' AND event_time < '2025-07-01' GROUP BY ALL UNION ALL "
    "SELECT device_id, 'lv', max(active_electric_degree) - min(active_electric_degree) FROM lv_history "
    "WHERE event_time >= '2025-04-01' AND event_time < '2025-07-01' GROUP BY ALL) "
    "SELECT device_id, asset_type, '2025-2' AS period, coalesce(n1, 0) AS n1, coalesce(n2, 0) AS n2, coalesce(n3, 0) AS n3, "
    f"{_score('n')} AS score, {_score('p')} AS previous_score, energy FROM assets LEFT JOIN c USING (device_id) "
    f"LEFT JOIN e ON e.device_id = assets.device_id AND kind = CASE WHEN asset_type = 'MV Switchgear' THEN 'mv' WHEN {_LV} THEN 'lv' END")


def _before(device: str) -> str:
    return (f"SELECT {device} ingest_time, seq, max(max(event_time)) OVER ({'PARTITION BY device_id' if device else ''} "
            f"ORDER BY ingest_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM r GROUP BY {device} ingest_time, seq")


SIGNAL_HISTORY_LATE_ROWS_SQL = (
    "WITH r AS (SELECT DISTINCT device_id, event_time, seq, ingest_time, variable FROM signal_history), "
    f"a AS ({_before('')}), d AS ({_before('device_id,')}) "
    "SELECT r.device_id, count(*) AS n_rows, count(*) FILTER (WHERE event_time < a.latest) AS late_rows, "
    "count(*) FILTER (WHERE event_time < d.latest) AS late_in_device FROM r JOIN a USING (ingest_time, seq) "
    "JOIN d ON d.device_id = r.device_id AND d.ingest_time = r.ingest_time AND d.seq = r.seq GROUP BY ALL")
