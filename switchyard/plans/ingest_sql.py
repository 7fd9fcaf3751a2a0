"""Reference SQL (DuckDB) of the derived LV alarms and the asset topic, used by the tests."""

from __future__ import annotations

from switchyard.functions.catalogue import LEVELS
from switchyard.functions.metrics import (ATS_METRICS, LV_METRICS, MV_METRICS, TX_METRICS,
                                          wire_name)

_R = "CASE WHEN rating LIKE '%A' THEN TRY_CAST(substr(rating, 1, length(rating) - 1) AS DOUBLE) END"
_CAB = ("CASE WHEN asset_type LIKE '%-Incoming' OR asset_type LIKE '%-Coupler' OR asset_type LIKE '%-Feeder' "
        "THEN 'acb' WHEN asset_type = 'ATS' OR asset_type LIKE '%-ATS' THEN 'ats' "
        "WHEN asset_type LIKE '%-Capacitor' THEN 'capacitor' WHEN asset_type LIKE '%-Drawer' THEN 'drawer' END")

LV_THRESHOLD_ALARMS_SQL = (
    f"WITH h AS (SELECT DISTINCT * FROM lv_history), "
    f"a AS (SELECT h.*, {_CAB} AS cab, {_R} AS r FROM h JOIN assets USING (device_id) "
    f"WHERE asset_type = 'ATS' OR asset_type LIKE 'LV Switchgear%'), "
    f"m AS (SELECT *, (phase_l1_current_percent + phase_l2_current_percent + phase_l3_current_percent) / 100 * r / 3 AS i, "
    f"(phase_l1_l2_voltage + phase_l2_l3_voltage + phase_l3_l1_voltage) / 3 AS v FROM a "
    f"WHERE r IS NOT NULL AND cab IS NOT NULL), "
    f"f AS (SELECT device_id, event_time, seq, unnest([ "
    f"CASE WHEN cab IN ('acb', 'drawer') AND i >= r * 1.05 THEN 'OverCurrent' END, "
    f"CASE WHEN i > r AND i < r * 1.05 THEN 'SlightOverCurrent' END, "
    f"CASE WHEN i >= r * 0.9 AND i <= r THEN 'UnderCurrent' END, "
    f"CASE WHEN cab = 'acb' AND v >= 440.00000000000006 THEN 'OverVoltage' END, "
    f"CASE WHEN cab = 'acb' AND v > 400 AND v < 440.00000000000006 THEN 'SlightOverVoltage' END, "
    f"CASE WHEN cab = 'acb' AND v >= 340 AND v < 360 THEN 'SlightUnderVoltage' END, "
    f"CASE WHEN cab = 'acb' AND v < 340 THEN 'UnderVoltage' END, "
    f"CASE WHEN cab = 'acb' AND contact_wear = 1.0 THEN 'ContactWear' END, "
    f"CASE WHEN cab = 'acb' AND contact_wear >= 0.9 THEN 'ContactWear90' END, "
    f"CASE WHEN cab = 'drawer' AND operation_number > 500 THEN 'OperationNumber500' END, "
    f"CASE WHEN cab = 'drawer' AND operation_number > 100 THEN 'OperationNumber100' END, "
    f"CASE WHEN cab = 'drawer' AND v >= 690 THEN 'RunVoltage690' END]) AS variable FROM m) "
    f"SELECT device_id, event_time, seq, variable, 1 AS value, "
    f"CASE WHEN variable IN ('OverCurrent', 'OverVoltage', 'UnderVoltage', 'ContactWear', 'OperationNumber500', "
    f"'RunVoltage690') THEN 1 WHEN variable IN ('SlightOverCurrent', 'ContactWear90', 'OperationNumber100') "
    f"THEN 2 ELSE 3 END AS level FROM f WHERE variable IS NOT NULL")

ASSET_PUBLISH_SQL = ("SELECT device_id AS key, to_json({'device_id': device_id, 'asset_type': asset_type, "
                     "'model': model})::VARCHAR AS value FROM assets")

_PEN = "CASE {0} WHEN 1 THEN 40 WHEN 2 THEN 10 ELSE 5 END"
_FLOOR = "CASE {0} WHEN 1 THEN 0 WHEN 2 THEN 70 ELSE 80 END"

# Sequential fold over LV devices' stored signals together with their derived alarms.
LV_ALARM_LIVE_SCORE_SQL = (
    "WITH RECURSIVE derived AS (" + LV_THRESHOLD_ALARMS_SQL + "), "
    "lvd AS (SELECT device_id FROM assets WHERE asset_type = 'ATS' OR asset_type LIKE 'LV Switchgear%'), "
    "r AS (SELECT DISTINCT * FROM (SELECT s.device_id, event_time, seq, variable, value, level "
    "FROM signal_history s JOIN lvd USING (device_id) UNION ALL "
    "SELECT device_id, event_time, seq, variable, value, level FROM derived) "
    "WHERE level IS NOT NULL AND value IS NOT NULL), "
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


def _key(name: str) -> str:
    """The first key of ``obj`` equal to ``name`` ignoring case, as a JSON path."""
    return (f"'$.\"' || list_filter(json_keys(obj), lambda x: lower(x) = '{name}')[1] || '\"'")


DEVICE_DEAD_LETTERS_SQL = (
    "WITH t AS (SELECT *, trim(payload) AS p FROM device_messages), "
    "j AS (SELECT *, CASE WHEN p LIKE '{%}' AND json_valid(p) AND json_type(CAST(p AS JSON)) = 'OBJECT' "
    "THEN CAST(p AS JSON) END AS obj FROM t), "
    f"f AS (SELECT *, json_extract_string(obj, {_key('iedname')}) AS name, "
    f"json_extract_string(obj, {_key('cktype')}) AS kind, "
    f"json_extract_string(obj, {_key('coltime')}) AS ct FROM j) "
    "SELECT topic_partition, topic_offset, payload AS content, received_at FROM f "
    "WHERE NOT coalesce(obj IS NOT NULL AND length(name) > 0 AND kind IS NOT NULL "
    "AND regexp_full_match(ct, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "AND try_strptime(ct, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)")


_VALID = (
    "WITH t AS (SELECT *, trim(payload) AS p FROM device_messages), "
    "j AS (SELECT *, CASE WHEN p LIKE '{%}' AND json_valid(p) AND json_type(CAST(p AS JSON)) = 'OBJECT' "
    "THEN CAST(p AS JSON) END AS obj FROM t), "
    f"f AS (SELECT *, json_extract_string(obj, {_key('iedname')}) AS name, "
    f"json_extract_string(obj, {_key('cktype')}) AS kind, "
    f"json_extract_string(obj, {_key('coltime')}) AS ct, json_extract(obj, {_key('iedparam')}) AS params FROM j), "
    "v AS (SELECT * FROM f WHERE obj IS NOT NULL AND length(name) > 0 AND kind IS NOT NULL "
    "AND regexp_full_match(ct, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "AND try_strptime(ct, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")

_LEVEL_CASE = "CASE " + " ".join(f"WHEN variable = '{name}' THEN {lv}" for name, lv in LEVELS.items()) + " END"

_SIGNALS = (
    f"{_VALID}, y AS (SELECT name AS device_id, CAST(strptime(ct, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time, "
    f"topic_offset AS seq, json_extract(params, '$[0]') AS e FROM v JOIN assets a ON a.device_id = v.name "
    f"WHERE kind = 'YX' AND json_type(params) = 'ARRAY' AND json_array_length(params) > 0), "
    f"z AS (SELECT device_id, event_time, seq, "
    f"json_extract_string(e, '$.\"' || list_filter(json_keys(e), lambda x: lower(x) = 'variablename')[1] || '\"') AS variable, "
    f"TRY_CAST(json_extract_string(e, '$.\"' || list_filter(json_keys(e), lambda x: lower(x) = 'value')[1] || '\"') AS INTEGER) AS value "
    f"FROM y), sg AS (SELECT device_id, event_time, seq, variable, value, {_LEVEL_CASE} AS level FROM z)")

SIGNAL_INGEST_SQL = f"{_SIGNALS} SELECT * FROM sg"

MESSAGE_TO_MV_HEALTH_MONTH_SQL = (
    f"{_SIGNALS}, g AS (SELECT sg.device_id, strftime(event_time, '%Y-%m') AS period, "
    "max(CASE WHEN level = 1 THEN 1 ELSE 0 END) AS h1, max(CASE WHEN level = 2 THEN 1 ELSE 0 END) AS h2, "
    "max(CASE WHEN level = 3 THEN 1 ELSE 0 END) AS h3, min(level) AS worst FROM sg "
    "JOIN assets a ON a.device_id = sg.device_id AND a.asset_type = 'MV Switchgear' "
    "WHERE value = 1 AND level IS NOT NULL GROUP BY ALL) "
    "SELECT device_id, period, CAST(greatest(100 - 40 * h1 - 10 * h2 - 5 * h3, "
    "CASE worst WHEN 1 THEN 0 WHEN 2 THEN 70 ELSE 80 END) AS INTEGER) AS score FROM g")

MESSAGE_TO_LIVE_HEALTH_SCORE_SQL = (
    "WITH RECURSIVE " + _SIGNALS[len("WITH "):].replace(
        "t AS (SELECT *, trim(payload) AS p FROM device_messages)",
        "t AS (SELECT *, trim(payload) AS p FROM device_messages WHERE payload IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY payload ORDER BY topic_partition, topic_offset) = 1)", 1)
    + ", r AS (SELECT * FROM sg WHERE level IS NOT NULL AND value IS NOT NULL), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time, seq, variable) AS rn FROM r), "
    "f0 AS (SELECT device_id, min(rn) AS rn FROM o WHERE value = 1 GROUP BY device_id), "
    "fold(device_id, rn, score, worst) AS ("
    f"SELECT o.device_id, o.rn, 100 - {_PEN.format('o.level')}, o.level FROM o JOIN f0 USING (device_id, rn) "
    "UNION ALL "
    f"SELECT o.device_id, o.rn, greatest(fold.score + CASE WHEN o.value = 1 THEN -1 ELSE 1 END * "
    f"{_PEN.format('least(fold.worst, o.level)')}, {_FLOOR.format('least(fold.worst, o.level)')}), "
    "least(fold.worst, o.level) FROM fold JOIN o ON o.device_id = fold.device_id AND o.rn = fold.rn + 1) "
    "SELECT device_id, CAST(score AS INTEGER) AS score, CAST(worst AS INTEGER) AS worst_level FROM fold "
    "QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY rn DESC) = 1")


def _elem_field(e: str, name: str) -> str:
    return (f"json_extract_string({e}, '$.\"' || list_filter(json_keys({e}), "
            f"lambda x: lower(x) = '{name}')[1] || '\"')")


def _metric(wire: str) -> str:
    first = (f"list_filter(els, lambda e: {_elem_field('e', 'variablename')} = '{wire}')[1]")
    return f"coalesce(TRY_CAST({_elem_field(first, 'value')} AS DOUBLE), 0.0)"


_ASSET_COLS = ("a.asset_type, trim(a.model) AS model, a.parent_id, a.location, a.rating, a.section, "
               "a.score_weight, a.load_weight")


def _readings(where: str, metrics, head: str, wires=None) -> str:
    wires = wires or {}
    cols = ", ".join(f"{_metric(wires.get(m, wire_name(m)))} AS {m}" for m in metrics)
    return (f"{_VALID}, y AS (SELECT v.*, a.*, CASE WHEN json_type(params) = 'ARRAY' THEN "
            f"json_extract(params, '$[*]') END AS els FROM v JOIN assets a ON a.device_id = v.name "
            f"WHERE kind = 'YC' AND ({where})), "
            f"w AS (SELECT name AS device_id, CAST(strptime(ct, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time, "
            f"topic_offset AS seq, {head}, {cols} FROM y)")


_HEAD = ("asset_type, trim(model) AS model, parent_id, location, rating, section, score_weight, "
         "load_weight")
_CAB = ("CASE WHEN asset_type LIKE '%-Incoming' OR asset_type LIKE '%-Coupler' OR asset_type LIKE '%-Feeder' "
        "THEN 'acb' WHEN asset_type = 'ATS' OR asset_type LIKE '%-ATS' THEN 'ats' "
        "WHEN asset_type LIKE '%-Capacitor' THEN 'capacitor' WHEN asset_type LIKE '%-Drawer' THEN 'drawer' END")

MV_READING_INGEST_SQL = _readings("asset_type = 'MV Switchgear'", MV_METRICS, _HEAD) + " SELECT * FROM w"
TX_READING_INGEST_SQL = _readings("asset_type = 'Transformer'", TX_METRICS, _HEAD) + " SELECT * FROM w"
LV_READING_INGEST_SQL = (
    _readings("asset_type LIKE 'LV Switchgear%'", LV_METRICS, f"{_CAB} AS cabinet, {_HEAD}")
    + " SELECT * REPLACE (TRY_CAST(trunc(operation_number) AS INTEGER) AS operation_number) FROM w")
ATS_READING_LOG_SQL = (
    _readings("asset_type = 'ATS' OR asset_type LIKE '%-ATS'", ATS_METRICS,
              "split_part(asset_type, '-', 1) AS asset_class, CASE WHEN instr(asset_type, '-') > 0 "
              "THEN substr(asset_type, instr(asset_type, '-') + 1) END AS asset_subclass",
              {m: m.capitalize() for m in ATS_METRICS})
    + " SELECT * FROM w")
MESSAGE_TO_MV_LATEST_READINGS_SQL = (
    _readings("asset_type = 'MV Switchgear'", MV_METRICS, _HEAD)
    + " SELECT device_id, event_time, " + ", ".join(MV_METRICS) + " FROM w QUALIFY row_number() OVER "
    "(PARTITION BY device_id ORDER BY event_time DESC, seq DESC) = 1")
ATS_CURRENT_READING_SQL = (ATS_READING_LOG_SQL.replace(" SELECT * FROM w", "") +
                           " SELECT * FROM w QUALIFY row_number() OVER "
                           "(PARTITION BY device_id ORDER BY event_time DESC, seq DESC) = 1")
_TX_TEMPS = ", ".join(f"avg({m}) AS avg_{m}, max({m}) AS max_{m}" for m in TX_METRICS)
TX_TEMPERATURE_SQL = (
    _readings("asset_type = 'Transformer'", TX_METRICS, _HEAD)
    + " SELECT device_id, strftime(date_trunc('day', event_time) + INTERVAL "
    "(CAST(floor(hour(event_time) / 8) * 8 AS INT)) HOUR + INTERVAL 28799 SECOND, '%Y-%m-%d %H:%M:%S') AS bucket, "
    + _TX_TEMPS + " FROM w GROUP BY ALL")

DEVICE_MESSAGE_INGEST_SQL = (
    f"{_VALID}, y AS (SELECT v.*, a.*, CASE WHEN json_type(params) = 'ARRAY' THEN "
    f"json_extract(params, '$[*]') END AS els FROM v JOIN assets a ON a.device_id = v.name) "
    f"SELECT topic_partition, topic_offset, name AS device_id, kind, "
    f"CAST(strptime(ct, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time, "
    f"list_transform(els, lambda e: {{'variable': {_elem_field('e', 'variablename')}, "
    f"'value': {_elem_field('e', 'value')}}}) AS params, {_HEAD} FROM y")
