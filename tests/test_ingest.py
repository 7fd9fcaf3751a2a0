"""Device ingest checked against a plain-Python reading of the same topic rows."""

import datetime as dt
import json
import re

import pytest
from switchyard.functions.metrics import MV_METRICS, wire_name
from switchyard.plans import ingest, ingest_sql
from tests.conftest import ODD, SMALL, assert_same_rows, check_against_sql, duck

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def parse(payload):
    """(device, kind, time, params) of a valid message, else None."""
    if payload is None:
        return None
    s = payload.strip()
    try:
        obj = json.loads(s)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    low = {}
    for k, v in obj.items():
        low.setdefault(k.lower(), v)
    name, kind, ct = low.get("iedname"), low.get("cktype"), low.get("coltime")
    if not isinstance(name, str) or not name or kind is None or not isinstance(ct, str):
        return None
    if not TIME.match(ct):
        return None
    try:
        t = dt.datetime.strptime(ct, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    params = []
    raw = low.get("iedparam")
    if isinstance(raw, list):
        for e in raw:
            el = {}
            for k, v in (e.items() if isinstance(e, dict) else []):
                el.setdefault(k.lower(), v)
            params.append((_text(el.get("variablename")), _text(el.get("value"))))
    return name, _text(kind), t, params


def topic(folder):
    return duck(folder).execute(
        "SELECT topic_partition, topic_offset, received_at, payload FROM device_messages").fetchall()


def assets(folder):
    return {r[0]: r for r in duck(folder).execute("SELECT * FROM assets").fetchall()}


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_dead_letters_are_exactly_the_invalid_rows(spark, folder):
    want = [(p, o, payload, r) for p, o, r, payload in topic(folder) if parse(payload) is None]
    got = [tuple(r) for r in ingest.device_dead_letters(spark, folder).collect()]
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name", ["device_dead_letters", "signal_ingest", "message_to_mv_health_month",
                                  "message_to_live_health_score", "message_to_mv_latest_readings",
                                  "mv_reading_ingest", "tx_reading_ingest", "lv_reading_ingest",
                                  "ats_reading_log", "ats_current_reading", "tx_temperature",
                                  "device_message_ingest", "asset_publish"])
def test_message_jobs_match_reference_sql(spark, folder, name):
    from switchyard.plans import tx

    job = getattr(ingest, name, None) or getattr(tx, name)
    check_against_sql(spark, job, getattr(ingest_sql, name.upper() + "_SQL"), folder)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_ingest_keeps_valid_rows_of_known_devices(spark, folder):
    known = assets(folder)
    want = []
    for p, o, _, payload in topic(folder):
        m = parse(payload)
        if m and m[0] in known:
            want.append((p, o, m[0], m[1], m[2]))
    rows = ingest.device_message_ingest(spark, folder).select(
        "topic_partition", "topic_offset", "device_id", "kind", "event_time").collect()
    assert_same_rows([tuple(r) for r in rows], want)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_mv_rows_pivot_first_metric_with_zero_fill(spark, folder):
    known = assets(folder)
    want = []
    for p, o, _, payload in topic(folder):
        m = parse(payload)
        if not (m and m[0] in known and m[1] == "YC" and known[m[0]][1] == "MV Switchgear"):
            continue
        values = []
        for col in MV_METRICS:
            hit = next((v for k, v in m[3] if k == wire_name(col)), None)
            try:
                values.append(float(hit) if hit is not None else 0.0)
            except ValueError:
                values.append(0.0)
        want.append((m[0], o, *values))
    got = ingest.mv_reading_ingest(spark, folder).select("device_id", "seq", *MV_METRICS).collect()
    assert_same_rows([tuple(r) for r in got], want)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_threshold_alarms_match_reference_sql(spark, folder):
    check_against_sql(spark, ingest.lv_threshold_alarms, ingest_sql.LV_THRESHOLD_ALARMS_SQL, folder)


def test_asset_messages_round_trip(spark):
    rows = ingest.asset_publish(spark, SMALL).collect()
    stored = assets(SMALL)
    assert len(rows) == len(stored)
    for r in rows:
        obj = json.loads(r["value"])
        assert set(obj) == {"device_id", "asset_type", "model"}
        a = stored[r["key"]]
        assert (obj["device_id"], obj["asset_type"], obj["model"]) == (a[0], a[1], a[2])


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_lv_alarm_live_score_matches_sequential_sql_fold(spark, folder):
    check_against_sql(spark, ingest.lv_alarm_live_score, ingest_sql.LV_ALARM_LIVE_SCORE_SQL, folder)


def test_lv_alarm_live_score_covers_lv_devices_only(spark):
    ids = {r["device_id"] for r in ingest.lv_alarm_live_score(spark, SMALL).collect()}
    types = {k: v[1] for k, v in assets(SMALL).items()}
    assert ids and all(types[i] == "ATS" or types[i].startswith("LV Switchgear") for i in ids)


def test_current_transfer_switch_reading_is_the_newest_logged(spark):
    log = [r.asDict() for r in ingest.ats_reading_log(spark, SMALL).collect()]
    newest = {}
    for r in log:
        if r["device_id"] not in newest or (r["event_time"], r["seq"]) > (
                newest[r["device_id"]]["event_time"], newest[r["device_id"]]["seq"]):
            newest[r["device_id"]] = r
    got = {r["device_id"]: r.asDict() for r in ingest.ats_current_reading(spark, SMALL).collect()}
    assert got == newest


def test_transformer_temperatures_per_8_hours(spark):
    from switchyard.plans import tx

    rows = [r.asDict() for r in ingest.tx_reading_ingest(spark, SMALL).collect()]
    buckets = {}
    for r in rows:
        t = r["event_time"]
        end = t.replace(hour=t.hour // 8 * 8 + 7, minute=59, second=59, microsecond=0)
        buckets.setdefault((r["device_id"], end.strftime("%Y-%m-%d %H:%M:%S")), []).append(
            r["a_phase_temperature"])
    got = {(r["device_id"], r["bucket"]): (r["avg_a_phase_temperature"], r["max_a_phase_temperature"])
           for r in tx.tx_temperature(spark, SMALL).collect()}
    assert set(got) == set(buckets)
    for k, v in buckets.items():
        assert abs(got[k][0] - sum(v) / len(v)) < 1e-9 and got[k][1] == max(v)


def test_ingest_keeps_asset_weights(spark):
    stored = assets(SMALL)
    for r in ingest.mv_reading_ingest(spark, SMALL).select("device_id", "score_weight",
                                                            "load_weight").distinct().collect():
        assert (r["score_weight"], r["load_weight"]) == (stored[r["device_id"]][7],
                                                         stored[r["device_id"]][8])


def _made_up_readings(spark):
    # made-up messages and assets for the test: two transfer switches typed both ways, one
    # MV cabinet whose message lacks a metric
    import datetime as dt

    from switchyard.sources import messages

    t = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([
        (0, 1, t, '{"IEDName":"s1","CKType":"YC","ColTime":"2024-01-05 08:00:00","IEDParam":[{"VariableName":"Ua","Value":"230"}]}'),
        (0, 2, t, '{"IEDName":"s2","CKType":"YC","ColTime":"2024-01-05 08:00:00","IEDParam":[{"VariableName":"Ia","Value":5}]}'),
        (0, 3, t, '{"IEDName":"m1","CKType":"YC","ColTime":"2024-01-05 08:00:00","IEDParam":[{"VariableName":"APhaseCurrent","Value":"7"}]}'),
    ], "topic_partition int, topic_offset long, received_at timestamp, payload string")
    reg = spark.createDataFrame([
        ("s1", "ATS", "A", None, "x", "400A", "I", None, None),
        ("s2", "LV Switchgear-ATS", "B", None, "x", "400A", "I", None, None),
        ("m1", "MV Switchgear", "C", None, "x", "630A", "I", 0.1, 0.2)],
        "device_id string, asset_type string, model string, parent_id string, location string, "
        "rating string, section string, score_weight double, load_weight double")
    return messages.route_by_kind(messages.enrich(messages.parse_envelopes(raw), reg))[0]


def test_both_transfer_switch_types_are_logged(spark):
    from switchyard.operators import widen

    rows = {r["device_id"]: r for r in widen.widen_ats(_made_up_readings(spark)).collect()}
    assert (rows["s1"]["asset_class"], rows["s1"]["asset_subclass"], rows["s1"]["ua"]) == ("ATS", None, 230.0)
    assert (rows["s2"]["asset_class"], rows["s2"]["asset_subclass"], rows["s2"]["ia"]) == (
        "LV Switchgear", "ATS", 5.0)


def test_absent_metrics_can_stay_null(spark):
    from switchyard.operators import widen

    readings = _made_up_readings(spark)
    assert widen.widen_mv(readings).first()["b_phase_current"] == 0.0
    assert widen.widen_mv(readings, fill=None).first()["b_phase_current"] is None
