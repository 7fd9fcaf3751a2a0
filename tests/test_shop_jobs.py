"""Shop, click-stream and text jobs against their reference SQL."""

import pytest

from switchyard.plans import clicks, shop, shop_sql, text
from tests.conftest import ODD, SMALL, check_against_sql

CASES = [
    (shop, "orders_goods_inner_join"), (shop, "orders_goods_left_join"),
    (shop, "orders_goods_right_join"), (shop, "orders_goods_full_join"),
    (shop, "orders_goods_name_lookup"), (shop, "income_by_user"),
    (shop, "income_by_user_status"), (shop, "orders_full_pull_cells"),
    (shop, "cells_scan_rebuild"), (shop, "cdc_route"), (shop, "cdc_apply_cells"),
    (shop, "app_usage_ingest"), (clicks, "channel_config_latest"), (clicks, "purchase_paths"),
    (clicks, "action_amount_tumbling"), (clicks, "action_count_changelog"),
    (clicks, "purchase_actions_stream_sql"), (text, "word_count"),
    (text, "word_count_observed"), (text, "running_word_count"),
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, name, folder):
    sql = getattr(shop_sql, name.upper() + "_SQL")
    check_against_sql(spark, getattr(module, name), sql, folder)
