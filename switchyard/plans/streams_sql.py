"""Reference SQL (DuckDB) of the jobs that keep stored tables up to date, used by the tests."""

from __future__ import annotations

from switchyard.plans.ingest_sql import _VALID
from switchyard.plans.shop_sql import PURCHASE_PATHS_SQL

SIGNAL_STORE_COMPACTION_SQL = (
    "SELECT CAST(event_time AS DATE) AS event_date, device_id, event_time, seq, ingest_time, variable, value, level "
    "FROM signal_history QUALIFY row_number() OVER (PARTITION BY seq, variable ORDER BY ingest_time) = 1")

# Valid messages, each payload once, at its first delivery.
_ONCE = (f"{_VALID}, o AS (SELECT *, CAST(strptime(ct, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS told FROM v "
         "QUALIFY row_number() OVER (PARTITION BY payload ORDER BY topic_offset, topic_partition) = 1)")

DEVICE_STATUS_STREAM_SQL = (
    f"{_ONCE} SELECT device_id, asset_type, count(*) FILTER (WHERE kind = 'YC') AS readings, "
    "count(*) FILTER (WHERE kind = 'YX') AS signals, max(told) FILTER (WHERE kind = 'YC') AS last_reading_time, "
    "max(told) FILTER (WHERE kind = 'YX') AS last_signal_time FROM assets LEFT JOIN o ON name = device_id GROUP BY ALL")


def _current(wire: str) -> str:
    number = ("TRY_CAST(json_extract_string(e, '$.\"' || list_filter(json_keys(e), lambda x: lower(x) = 'value')[1] || '\"') "
              "AS DOUBLE)")
    name = "json_extract_string(e, '$.\"' || list_filter(json_keys(e), lambda x: lower(x) = 'variablename')[1] || '\"')"
    first = f"list_filter(es, lambda e: {name} = '{wire}')[1]"
    value = number.replace("(e,", f"({first},").replace("json_keys(e)", f"json_keys({first})")
    return f"coalesce(CASE WHEN isfinite({value}) THEN {value} END, 0)"


MESSAGE_TO_MV_RUN_LEDGER_SQL = (
    f"{_ONCE}, l AS (SELECT name AS device_id, told, topic_offset, topic_partition, CAST(params AS JSON[]) AS es FROM o "
    "JOIN assets ON name = device_id WHERE kind = 'YC' AND asset_type = 'MV Switchgear'), "
    f"m AS (SELECT device_id, told, topic_offset, topic_partition, ({_current('APhaseCurrent')} + {_current('BPhaseCurrent')} "
    f"+ {_current('CPhaseCurrent')}) / 3 AS m FROM l), "
    "r AS (SELECT *, year(told) AS year, CASE WHEN row_number() OVER w = 1 THEN m > 1 ELSE m >= 1 END AS running, "
    "coalesce((epoch_us(lead(told) OVER w) - epoch_us(told)) // 60000000, 0) AS gap FROM m "
    "WINDOW w AS (PARTITION BY device_id, year(told) ORDER BY told, topic_offset, topic_partition)) "
    "SELECT device_id, CAST(year AS INTEGER) AS year, "
    + ", ".join(f"CAST(coalesce(sum(gap) FILTER (WHERE {state}running AND quarter(told) = {q}), 0) AS BIGINT) AS {name}_min_q{q}"
                for q in (1, 2, 3, 4) for state, name in (("", "run"), ("NOT ", "down")))
    + ", arg_max(CASE WHEN running THEN 0 ELSE 1 END, (told, topic_offset, topic_partition)) AS status, "
    "arg_max(m, (told, topic_offset, topic_partition)) AS last_current FROM r GROUP BY ALL")

ATS_EVENT_LOG_SQL = (
    "WITH s AS (SELECT DISTINCT device_id, variable, event_time, seq, value FROM signal_history JOIN assets USING (device_id) "
    "WHERE value IS NOT NULL AND (asset_type = 'ATS' OR asset_type LIKE '%-ATS')), "
    "p AS (SELECT *, lag(value) OVER w AS pv, (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 3.6e9 AS gap FROM s "
    "WINDOW w AS (PARTITION BY device_id, variable ORDER BY event_time, seq)) SELECT device_id, variable, event_time, seq, value, "
    + ", ".join(f"coalesce(sum({gain}) FILTER (WHERE variable = '{name}' AND pv = {value}) OVER w, 0) AS {total}"
                for total, name, value, gain in (("run_hours", "ATSQuickBreak", 0, "gap"), ("down_hours", "ATSQuickBreak", 1, "gap"),
                                                 ("off_count", "ATSSwitchPosition", 0, "1"), ("on_count", "ATSSwitchPosition", 1, "1")))
    + " FROM p WINDOW w AS (PARTITION BY device_id, variable ORDER BY event_time, seq)")

PURCHASE_PATHS_STREAM_SQL = PURCHASE_PATHS_SQL
