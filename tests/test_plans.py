"""Physical plans: no Python in batch jobs, dimensions broadcast, filters and projections
pushed into the Parquet scan, per-key windows cut into slices."""

import contextlib
import io

import pytest

from switchyard.plans import  mv, shop, state, text
from tests.conftest import SMALL


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_health_report_broadcasts_assets_and_pushes_filters(spark):
    plan = plan_of(mv.mv_health_month(spark, SMALL))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EqualTo(value,1)" in plan and "EqualTo(asset_type,MV Switchgear)" in plan
    assert "ReadSchema: struct<device_id:string,event_time:timestamp,value:int,level:int>" in plan


def test_range_scan_pushes_time_bounds_and_prunes_columns(spark):
    plan = plan_of(state.history_range_scan(spark, SMALL))
    assert "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan
    assert "ReadSchema: struct<device_id:string,event_time:timestamp,seq:bigint,a_phase_current" in plan


def test_ordered_jobs_sort_per_key_and_day_slice(spark):
    plan = plan_of(state.live_health_score(spark, SMALL))
    assert "_slice" in plan
    assert "hashpartitioning(device_id#" in plan


def test_outer_joins_never_shuffle_the_orders(spark):
    for job in (shop.orders_goods_right_join, shop.orders_goods_full_join):
        plan = plan_of(job(spark, SMALL))
        assert "SortMergeJoin" not in plan
