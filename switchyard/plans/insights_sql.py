"""Reference SQL (DuckDB) of the jobs on causes, corrections, daily energy and reliability, used by the tests."""

from __future__ import annotations

_CHANGES = (
    "WITH s AS (SELECT DISTINCT device_id, variable, event_time, seq, value, level FROM signal_history WHERE value IS NOT NULL), "
    "c AS (SELECT * FROM s WINDOW w AS (PARTITION BY device_id, variable ORDER BY event_time, seq) "
    "QUALIFY lag(value) OVER w IS DISTINCT FROM value)")

ALARM_CAUSES_SQL = (
    f"{_CHANGES}, r AS (SELECT * FROM c WHERE value = 1 AND level IS NOT NULL), "
    "u AS (SELECT device_id, parent_id AS up, 0 AS far FROM assets UNION ALL SELECT a.device_id, b.parent_id, 1 FROM assets a "
    "JOIN assets b ON a.parent_id = b.device_id), "
    "p AS (SELECT r.seq, r.variable, x.device_id AS d, x.variable AS v, x.event_time AS t FROM r JOIN u USING (device_id) JOIN r x ON x.device_id = up "
    "AND x.event_time BETWEEN r.event_time - INTERVAL 1 HOUR AND r.event_time AND (x.seq, x.variable) != (r.seq, r.variable) "
    "QUALIFY row_number() OVER (PARTITION BY r.seq, r.variable ORDER BY far DESC, x.event_time DESC, x.seq DESC, x.variable DESC) = 1) "
    "SELECT device_id, variable, event_time, seq, level, d AS cause_device, v AS cause_variable, t AS cause_time "
    "FROM r LEFT JOIN p USING (seq, variable)")

ALARM_REPORT_CORRECTIONS_SQL = (
    "WITH r AS (SELECT DISTINCT device_id, variable, seq, level, strftime(event_time, '%Y-%m') AS period, ingest_time, "
    "ingest_time >= date_trunc('month', event_time) + INTERVAL 1 MONTH + INTERVAL 1 HOUR AS late FROM signal_history "
    "WHERE value = 1 AND level IN (1, 2, 3)) SELECT device_id, period, "
    + ", ".join(f"count(*) FILTER (WHERE level = {k}{also}) AS {name}{k}"
                for name, also in (("published", " AND NOT late"), ("n", "")) for k in (1, 2, 3))
    + ", max(ingest_time) FILTER (WHERE late) AS corrected_at FROM r GROUP BY ALL HAVING bool_or(late)")

DEVICE_ENERGY_DAY_SQL = (
    "WITH m AS (SELECT device_id, event_time, seq, positive_active AS meter FROM mv_history JOIN assets USING (device_id) "
    "WHERE asset_type = 'MV Switchgear' UNION SELECT device_id, event_time, seq, active_electric_degree FROM lv_history "
    "JOIN assets USING (device_id) WHERE asset_type = 'ATS' OR asset_type LIKE 'LV Switchgear%'), "
    "r AS (SELECT * FROM m WHERE meter > 0 AND isfinite(meter) QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq DESC) = 1), "
    "g AS (SELECT device_id, event_time AS s, lead(event_time) OVER w AS e, greatest(lead(meter) OVER w - meter, 0) AS rise FROM r "
    "WINDOW w AS (PARTITION BY device_id ORDER BY event_time)), "
    "d AS (SELECT *, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day "
    "FROM g WHERE e IS NOT NULL), "
    "n AS (SELECT device_id, date_trunc('day', event_time) AS day, count(*) AS readings FROM r GROUP BY ALL) "
    "SELECT device_id, CAST(day AS DATE) AS day, sum(rise * (epoch_us(least(e, day + INTERVAL 1 DAY)) - epoch_us(greatest(s, day))) "
    "/ (epoch_us(e) - epoch_us(s))) AS energy, coalesce(any_value(readings), 0) AS readings FROM d LEFT JOIN n USING (device_id, day) "
    "GROUP BY device_id, day")

MODEL_RELIABILITY_SQL = (
    _CHANGES.replace("value IS NOT NULL)", "value IS NOT NULL AND event_time < '2025-07-01')", 1)
    + ", f AS (SELECT device_id, value, level, event_time AS s, coalesce(lead(event_time) OVER (PARTITION BY device_id, variable "
    "ORDER BY event_time, seq), '2025-07-01') AS e FROM c), "
    "b AS (SELECT *, max(e) OVER (PARTITION BY device_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached "
    "FROM f WHERE value = 1 AND level = 1), "
    "k AS (SELECT *, sum(CASE WHEN reached IS NULL OR s > reached THEN 1 ELSE 0 END) OVER (PARTITION BY device_id ORDER BY s, e "
    "ROWS UNBOUNDED PRECEDING) AS k FROM b), "
    "i AS (SELECT device_id AS d, min(s) AS s, max(e) AS e FROM k GROUP BY device_id, k), "
    "y(year, o, c) AS (VALUES (2023, TIMESTAMPTZ '2023-01-01', TIMESTAMPTZ '2024-01-01'), (2024, '2024-01-01', '2025-01-01'), "
    "(2025, '2025-01-01', '2025-07-01')), "
    "t AS (SELECT asset_type, trim(model) AS model, year, o, c, count(DISTINCT device_id) AS devices, "
    "count(*) FILTER (WHERE s >= o AND s < c) AS failures, "
    "coalesce(sum(epoch_us(least(e, c)) - epoch_us(greatest(s, o))) FILTER (WHERE s < c AND e > o), 0) / 3.6e9 AS fault_hours "
    "FROM assets CROSS JOIN y LEFT JOIN i ON d = device_id GROUP BY ALL) "
    "SELECT asset_type, model, year, devices, failures, fault_hours, "
    "CASE WHEN failures > 0 THEN (devices * (epoch(c) - epoch(o)) / 3600 - fault_hours) / failures END AS mtbf_hours, "
    "CASE WHEN failures > 0 THEN fault_hours / failures END AS mttr_hours FROM t")
