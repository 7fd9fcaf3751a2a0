"""Operators on small rows built here, with the edge cases of each rule.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchyard.operators import alarms, compare, extremes, ledgers, scoring, sequences, widen
from switchyard.sources import messages

T0 = dt.datetime(2024, 1, 1)


def _signals(spark, rows):
    """rows: (device, minute, variable, value, level) -> signal frame ordered by minute."""
    data = [(d, T0 + dt.timedelta(minutes=m), i, var, val, lv)
            for i, (d, m, var, val, lv) in enumerate(rows)]
    return spark.createDataFrame(
        data, "device_id string, event_time timestamp, seq long, variable string, value int, level int")


@pytest.mark.parametrize("levels,score", [
    ({1}, 60), ({2}, 90), ({3}, 95), ({1, 2}, 50), ({1, 3}, 55), ({2, 3}, 85), ({1, 2, 3}, 45)])
def test_health_score_depends_on_distinct_levels_only(spark, levels, score):
    rows = [("d", i, f"v{lv}", 1, lv) for i, lv in enumerate(sorted(levels) * 3)]
    rows += [("d", 99, "cleared", 0, 1), ("d", 98, "uncatalogued", 1, None)]
    out = scoring.health_score(_signals(spark, rows), ["device_id"]).collect()
    assert [r["score"] for r in out] == [score]


def test_health_score_has_no_row_without_raised_alarms(spark):
    rows = [("d", 0, "QuickBreak", 0, 1), ("d", 1, "Other", 1, None)]
    assert scoring.health_score(_signals(spark, rows), ["device_id"]).count() == 0


def test_alarm_profile_counts_shares_and_ties(spark):
    rows = [("d", 0, "B", 1, 2), ("d", 1, "A", 1, 2), ("d", 2, "C", 1, 1), ("d", 3, "X", 1, None),
            ("d", 4, "A", 0, 2)]
    r = scoring.alarm_profile(_signals(spark, rows), ["device_id"], top_count=True).first()
    assert (r["n1"], r["n2"], r["n3"], r["total"]) == (1, 2, 0, 3)
    assert r["share2"] == pytest.approx(2 / 3) and r["top_variable"] == "A" and r["top_n"] == 1


def test_alarm_profile_with_only_uncatalogued_raises(spark):
    r = scoring.alarm_profile(_signals(spark, [("d", 0, "X", 1, None)]), ["device_id"]).first()
    assert (r["total"], r["share1"], r["top_variable"]) == (0, 0.0, "X")


def test_live_score_example_and_clears_before_first_raise(spark):
    seq = [(3, 1), (2, 1), (3, 1), (2, 1), (1, 1), (3, 0), (3, 0)]
    rows = [("d", 0, "early clear", 0, 1)] + [("d", i + 1, "v", v, lv) for i, (lv, v) in enumerate(seq)]
    r = scoring.live_health_score(_signals(spark, rows), ["device_id"],
                                  ["event_time", "seq", "variable"]).first()
    assert (r["score"], r["worst_level"]) == (110, 1)


def test_live_score_across_days_and_copies(spark):
    # raises and clears spread over three days, one row stored twice
    rows = [("d", 0, "a", 1, 3), ("d", 1500, "b", 1, 2), ("d", 3000, "c", 0, 2)]
    df = _signals(spark, rows)
    df = df.unionByName(df.where("variable = 'b'"))
    r = scoring.live_health_score(df, ["device_id"], ["event_time", "seq", "variable"]).first()
    assert (r["score"], r["worst_level"]) == (95, 2)


def _changes(spark, values):
    rows = [("k", "quarter", f"2024-{i + 1}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, grain string, period string, v double")
    return {r["period"]: (r["change_ratio"], r["change_label"])
            for r in compare.compare_periods(df, ["key"], "v").collect()}


def test_change_labels_at_the_threshold(spark):
    for nxt, label in ((105.0, "flat"), (106.0, "increased"), (95.0, "flat"), (94.0, "decreased")):
        out = _changes(spark, [100.0, nxt])
        assert out["2024-1"] == (0.0, "") and out["2024-2"][1] == label


def test_change_from_zero(spark):
    assert _changes(spark, [0.0, 0.0])["2024-2"] == (0.0, "")
    assert _changes(spark, [0.0, 3.0])["2024-2"] == (None, "increased")


def test_change_needs_the_adjacent_period(spark):
    df = spark.createDataFrame([("k", "quarter", "2024-1", 1.0), ("k", "quarter", "2024-3", 2.0),
                                ("k", "year", "2023", 4.0), ("k", "year", "2024", 2.0)],
                               "key string, grain string, period string, v double")
    out = {(r["grain"], r["period"]): r["change_label"]
           for r in compare.compare_periods(df, ["key"], "v").collect()}
    assert out[("quarter", "2024-3")] == "" and out[("year", "2024")] == "decreased"


def test_extreme_months_break_ties_by_earlier_month(spark):
    df = spark.createDataFrame([("d", "2024-01", 1880.0), ("d", "2024-02", 5880.0),
                                ("d", "2024-03", 2880.0), ("e", "2024-01", 5.0), ("e", "2024-02", 5.0)],
                               "device_id string, month string, m double")
    out = {r["device_id"]: (r["min_month"], r["max_month"])
           for r in extremes.extreme_months(df, ["device_id"], "m").collect()}
    assert out == {"d": ("2024-01", "2024-02"), "e": ("2024-01", "2024-01")}


def test_top_k_pads_unused_places(spark):
    df = spark.createDataFrame([("c", "t2", 5.0), ("c", "t1", 5.0), ("c", "t3", None)],
                               "cls string, device_id string, load double")
    r = extremes.top_k(df, ["cls"], "load", "device_id", 3).first()
    assert (r["top1"], r["top2"], r["top3"]) == ("t1", "t2", "")


def _readings(spark, minutes_and_currents, device="m"):
    rows = [(device, T0 + dt.timedelta(minutes=m), i, float(c), float(c), float(c))
            for i, (m, c) in enumerate(minutes_and_currents)]
    return spark.createDataFrame(rows, "device_id string, event_time timestamp, seq long, "
                                       "a_phase_current double, b_phase_current double, "
                                       "c_phase_current double")


def test_run_ledger_example(spark):
    r = ledgers.run_ledger_month(_readings(spark, [(0, 5), (10, 0), (25, 0), (30, 1), (50, 1)])).first()
    assert (r["run_min"], r["down_min"], r["status"]) == (30, 20, 0)


def test_run_ledger_first_row_needs_more_than_one_amp(spark):
    r = ledgers.run_ledger_month(_readings(spark, [(0, 1), (10, 1)])).first()
    assert (r["run_min"], r["down_min"]) == (0, 10)


def test_fault_ledger_example(spark):
    seed = ledgers.seed_fault_ledger(spark.createDataFrame([("f",)], "device_id string"),
                                     "2024-01", "2024-01")
    sig = _signals(spark, [("f", 100, "FanOperationStatus", 1, 1),
                           ("f", 130, "FanOperationStatus", 0, 1),
                           ("g", 10, "FanOperationStatus", 1, 1)])
    out = {r["device_id"]: r for r in ledgers.fault_ledger(sig, seed, "FanOperationStatus").collect()}
    assert set(out) == {"f"}
    assert (out["f"]["run_min"], out["f"]["down_min"], out["f"]["status"]) == (44610.0, 30.0, 0)


def test_count_windows_examples(spark):
    rows = [(k, T0 + dt.timedelta(minutes=i), i, v) for i, (k, v) in enumerate(
        [("a", 100), ("a", 78), ("a", 99), ("b", 81), ("b", 59), ("b", 97), ("c", 1), ("c", 2)])]
    df = spark.createDataFrame(rows, "device_id string, event_time timestamp, seq long, v long")
    sums = {r["device_id"]: r["value"] for r in sequences.count_windows(
        df, ["device_id"], ["event_time", "seq"], 3, F.sum("v")).collect()}
    assert sums == {"a": 277, "b": 237}
    ints = {r["device_id"]: r["value"] for r in sequences.count_windows(
        df.replace({100: 4, 78: 2, 99: 2, 81: 3, 59: 2, 97: 9}, subset=["v"]), ["device_id"],
        ["event_time", "seq"], 3, F.expr("sum(v) div 3")).collect()}
    assert ints == {"a": 2, "b": 4}


def test_marker_segments_example(spark):
    values = [1, 2, 3, 4, 5, 1, 3, 4, 5, 6, 7, 1, 4, 5, 3, 9, 9, 2, 1]
    rows = [("d", i, f"s{v}", v, None) for i, v in enumerate(values)]
    out = sequences.marker_segments(_signals(spark, rows)).orderBy("marker_seq").collect()
    assert [r["n"] for r in out] == [4, 5, 6]
    assert out[0]["items"] == "s2 s3 s4 s5"


def test_purchase_path_example_and_ties(spark):
    kinds = ["VIEW_PRODUCT", "VIEW_PRODUCT", "ADD_TO_CART", "PURCHASE", "VIEW_PRODUCT", "PURCHASE"]
    rows = [("u", "APP", k, 1000 * i, None) for i, k in enumerate(kinds)]
    rows.append(("u", "APP", "VIEW_PRODUCT", 3000, None))
    ev = spark.createDataFrame(rows, "user_id string, channel string, event_type string, "
                                     "event_time long, data string")
    cfg = spark.createDataFrame([("WEB", 0, 3)], "channel string, past_purchases int, "
                                                 "max_path_length int")
    out = sequences.purchase_paths(ev, cfg).collect()
    assert [(r["purchase_time"], r["path_length"], r["view_count"]) for r in out] == [(3000, 5, 3)]


def test_expand_counts_spreads_one_big_key(spark, monkeypatch):
    monkeypatch.setattr(sequences, "EXPAND_CHUNK", 10)
    counts = spark.createDataFrame([("hot", 35), ("cold", 2), ("none", 0)], "k string, c long")
    out = sequences.expand_counts(counts, ["k"], "c", partitions=4)
    got = sorted((r["k"], r["n"]) for r in out.collect())
    assert got == sorted([("hot", i) for i in range(1, 36)] + [("cold", 1), ("cold", 2)])


def _lv_row(spark, asset_type, rating, pct, volts=(400.0, 400.0, 400.0), wear=0.0, ops=0):
    return spark.createDataFrame(
        [("x", T0, 1, asset_type, rating, pct, pct, pct, *volts, wear, ops)],
        "device_id string, event_time timestamp, seq long, asset_type string, rating string, "
        "phase_l1_current_percent double, phase_l2_current_percent double, "
        "phase_l3_current_percent double, phase_l1_l2_voltage double, phase_l2_l3_voltage double, "
        "phase_l3_l1_voltage double, contact_wear double, operation_number int")


def _fired(spark, **kw):
    return sorted(r["variable"] for r in alarms.derive_alarms(_lv_row(spark, **kw)).collect())


def test_current_bands_of_a_100_amp_breaker(spark):
    acb = "LV Switchgear-Feeder"
    assert _fired(spark, asset_type=acb, rating="100A", pct=50.0) == []
    assert _fired(spark, asset_type=acb, rating="100A", pct=95.0) == ["UnderCurrent"]
    assert _fired(spark, asset_type=acb, rating="100A", pct=100.0) == ["UnderCurrent"]
    assert _fired(spark, asset_type=acb, rating="100A", pct=102.0) == ["SlightOverCurrent"]
    assert _fired(spark, asset_type=acb, rating="100A", pct=120.0) == ["OverCurrent"]
    assert _fired(spark, asset_type=acb, rating="100", pct=120.0) == []


def test_voltage_bands_of_a_breaker(spark):
    acb = "LV Switchgear-Incoming"
    got = [_fired(spark, asset_type=acb, rating="100A", pct=10.0, volts=(v, v, v))
           for v in (339.0, 340.0, 360.0, 400.0, 440.0, 441.0)]
    assert got == [["UnderVoltage"], ["SlightUnderVoltage"], [], [], ["SlightOverVoltage"],
                   ["OverVoltage"]]


def test_wear_and_operation_counts(spark):
    acb, drawer = "LV Switchgear-Coupler", "LV Switchgear-Drawer"
    wear = [len(_fired(spark, asset_type=acb, rating="10A", pct=1.0, wear=w))
            for w in (0.89, 0.9, 1.0, 1.1)]
    assert wear == [0, 1, 2, 1]
    ops = [len(_fired(spark, asset_type=drawer, rating="10A", pct=1.0, ops=n))
           for n in (100, 101, 500, 501)]
    assert ops == [0, 1, 1, 2]


def test_first_metric_wins_and_absent_is_zero(spark):
    # made-up device messages for the test
    raw = spark.createDataFrame([
        (0, 1, T0, '{"IEDName":"m","CKType":"YC","ColTime":"2024-01-05 08:00:00",'
                   '"IEDParam":[{"VariableName":"APhaseCurrent","Value":"7"},'
                   '{"variableName":"APhaseCurrent","value":9}]}'),
        (0, 2, T0, ""), (0, 3, T0, '{"IEDName":"m",'), (0, 4, T0, None),
        (0, 5, T0, '{"IEDName":"m","CKType":"YC","ColTime":"2024-02-30 08:00:00"}'),
        (0, 6, T0, '{"IEDName":"ghost","CKType":"YC","ColTime":"2024-01-05 08:00:00"}'),
    ], "topic_partition int, topic_offset long, received_at timestamp, payload string")
    assets = spark.createDataFrame([("m", "MV Switchgear", " MX ", None, "site", "630A", "I", 0.1, 0.2)],
                                   "device_id string, asset_type string, model string, parent_id string, "
                                   "location string, rating string, section string, "
                                   "score_weight double, load_weight double")
    parsed = messages.parse_envelopes(raw)
    assert sorted(r["topic_offset"] for r in messages.dead_letters(parsed).collect()) == [2, 3, 4, 5]
    enriched = messages.enrich(parsed, assets)
    assert [r["topic_offset"] for r in enriched.collect()] == [1]
    mv = widen.widen_mv(enriched).first()
    assert (mv["a_phase_current"], mv["b_phase_current"], mv["model"]) == (7.0, 0.0, "MX")


def test_slices_spread_a_device_holding_most_rows(spark):
    # made-up readings: one device holds 90% of the rows, spread over 60 days
    from switchyard.operators.ordered import drop_copies

    n = 6000
    rows = spark.range(n).selectExpr(
        "CASE WHEN id % 10 = 0 THEN concat('cold', id % 7) ELSE 'hot' END AS device_id",
        "timestamp_seconds(1704067200 + id * 864) AS event_time", "id AS seq")
    sliced = drop_copies(rows, ["device_id"], ["event_time", "seq"], ["seq"])
    # at this size adaptive execution would merge every shuffle partition into one
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["n"] for r in sliced.groupBy(F.spark_partition_id().alias("p"))
                 .agg(F.count(F.lit(1)).alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == n and max(sizes) < 0.5 * n


def test_ledger_gaps_cross_day_slices(spark):
    r = ledgers.run_ledger_month(_readings(spark, [(0, 5), (1440 * 2, 0), (1440 * 5, 3)])).first()
    assert (r["run_min"], r["down_min"], r["status"]) == (2880, 4320, 0)


def test_results_do_not_depend_on_the_slice_width(spark):
    from switchyard.plans import clicks, state
    from tests.conftest import SMALL, assert_same_rows

    jobs = (state.live_health_score, state.mv_run_ledger_month, state.liveness_merge,
            state.signal_clear_runs, state.mv_power_count_window_sum, clicks.purchase_paths)
    by_day = [[tuple(r) for r in job(spark, SMALL).collect()] for job in jobs]
    spark.conf.set("switchyard.slice", "hour")
    try:
        by_hour = [[tuple(r) for r in job(spark, SMALL).collect()] for job in jobs]
    finally:
        spark.conf.unset("switchyard.slice")
    for day, hour in zip(by_day, by_hour):
        assert_same_rows(hour, day)


def test_joined_groups_keep_null_keys(spark):
    from switchyard.operators.relational import join_groups

    left = spark.createDataFrame([(None, 1, "a"), ("I", 1, "b")], "section string, q int, x string")
    right = spark.createDataFrame([(None, 1, 5), ("I", 1, 6)], "section string, q int, y int")
    assert {tuple(r) for r in join_groups(left, right, ["section", "q"]).collect()} == {(None, 1, "a", 5), ("I", 1, "b", 6)}
