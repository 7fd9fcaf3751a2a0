"""Reference SQL (DuckDB) of the shop, click-stream and text jobs, used by the tests."""

from __future__ import annotations

ORDERS_GOODS_INNER_JOIN_SQL = ("SELECT o.order_id, o.goods_id, g.name FROM shop_orders o "
                               "JOIN goods g ON g.goods_id = o.goods_id")
ORDERS_GOODS_LEFT_JOIN_SQL = ("SELECT o.order_id, o.goods_id, coalesce(g.name, 'null') AS name "
                              "FROM shop_orders o LEFT JOIN goods g ON g.goods_id = o.goods_id")
ORDERS_GOODS_RIGHT_JOIN_SQL = ("SELECT o.order_id, g.goods_id, g.name FROM shop_orders o "
                               "RIGHT JOIN goods g ON g.goods_id = o.goods_id")
ORDERS_GOODS_FULL_JOIN_SQL = (
    "SELECT o.order_id, coalesce(o.goods_id, g.goods_id) AS goods_id, "
    "CASE WHEN o.order_id IS NOT NULL AND g.goods_id IS NULL THEN 'null' ELSE g.name END AS name "
    "FROM shop_orders o FULL JOIN goods g ON g.goods_id = o.goods_id")
ORDERS_GOODS_NAME_LOOKUP_SQL = (
    "SELECT o.order_id, o.user_id, o.total_money, g.name AS goods_name FROM shop_orders o "
    "LEFT JOIN goods g ON g.goods_id = o.goods_id")
INCOME_BY_USER_SQL = "SELECT user_id, sum(total_money) AS income FROM shop_orders GROUP BY user_id"
INCOME_BY_USER_STATUS_SQL = ("SELECT user_id, sum(total_money) AS income FROM shop_orders "
                             "WHERE status = 1 GROUP BY user_id")

_CELL_COLUMNS = ("order_no", "user_id", "goods_id", "goods_money", "total_money", "status",
                 "pay_type", "pay_from", "province", "created")


def _cell(col: str) -> str:
    if col == "created":
        return "strftime(created AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"
    return f"CAST({col} AS VARCHAR)"


ORDERS_FULL_PULL_CELLS_SQL = " UNION ALL ".join(
    f"SELECT CAST(order_id AS VARCHAR) AS row_key, 'f' AS family, '{c}' AS qualifier, "
    f"{_cell(c)} AS value FROM shop_orders WHERE {c} IS NOT NULL" for c in _CELL_COLUMNS)

CELLS_SCAN_REBUILD_SQL = "SELECT * FROM shop_orders"

_FLOW = ("fl AS (SELECT * FROM sync_flows QUALIFY row_number() OVER "
         "(PARTITION BY database, table_name ORDER BY flow_id DESC) = 1)")

CDC_ROUTE_SQL = (
    f"WITH {_FLOW} SELECT c.change_id, c.database, c.table_name, c.change_type, fl.flow_id, "
    f"fl.target, fl.family, fl.uppercase, fl.key_columns, fl.commit_batch FROM binlog_changes c "
    f"LEFT JOIN fl ON fl.database = c.database AND fl.table_name = c.table_name "
    f"WHERE coalesce(fl.status, 2) = 2")

CDC_APPLY_CELLS_SQL = (
    f"WITH {_FLOW}, ch AS (SELECT c.change_id, c.data, fl.target, fl.family, fl.uppercase, fl.key_columns "
    f"FROM binlog_changes c JOIN fl ON fl.database = c.database AND fl.table_name = c.table_name "
    f"WHERE fl.status = 2 AND upper(c.change_type) = 'INSERT' AND NOT c.is_ddl), "
    f"rw AS (SELECT change_id, target, family, uppercase, key_columns, "
    f"unnest(data) AS r, unnest(range(len(data))) AS pos FROM ch WHERE data IS NOT NULL AND len(data) > 0), "
    f"kt AS (SELECT *, array_to_string(list_transform(string_split(trim(key_columns), ','), "
    f"lambda n: coalesce(r[n], '')), '|') AS key_text FROM rw), "
    f"ce AS (SELECT change_id, pos, target, family, uppercase, substr(md5(key_text), 1, 8) || '_' || key_text AS row_key, "
    f"unnest(map_entries(r)) AS e FROM kt), "
    f"cv AS (SELECT change_id, pos, target, family, row_key, CASE WHEN uppercase THEN upper(e.key) ELSE e.key END AS qualifier, "
    f"e.value AS value FROM ce WHERE e.value IS NOT NULL) "
    f"SELECT target, row_key, family, qualifier, arg_max(value, (change_id, pos)) AS value FROM cv GROUP BY ALL")

APP_USAGE_INGEST_SQL = (
    "SELECT user_id, day, begin_time, end_time, CAST(pos - 1 AS INTEGER) AS pos, "
    "data[pos].package AS package, data[pos].active_time AS active_time "
    "FROM (SELECT *, unnest(range(1, len(data) + 1)) AS pos FROM app_usage WHERE data IS NOT NULL)")

CHANNEL_CONFIG_LATEST_SQL = (
    "WITH ch AS (SELECT DISTINCT channel FROM user_actions), "
    "cf AS (SELECT * FROM channel_configs QUALIFY row_number() OVER (PARTITION BY channel ORDER BY config_offset DESC) = 1) "
    "SELECT ch.channel, cf.register_date, CAST(coalesce(cf.past_purchases, 0) AS INTEGER) AS past_purchases, "
    "CAST(coalesce(cf.max_path_length, 3) AS INTEGER) AS max_path_length FROM ch LEFT JOIN cf USING (channel)")

PURCHASE_PATHS_SQL = (
    "WITH e AS (SELECT DISTINCT user_id, channel, event_type, event_time, data FROM user_actions "
    "WHERE event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')), "
    "c AS (SELECT *, min(CASE WHEN event_type = 'PURCHASE' THEN event_time END) OVER (PARTITION BY user_id, channel "
    "ORDER BY event_time DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close FROM e), "
    "p AS (SELECT user_id, channel, close AS purchase_time, CAST(count(*) AS INTEGER) AS path_length, "
    "CAST(count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT') AS INTEGER) AS view_count, "
    "CAST(count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS INTEGER) AS add_count, "
    "CAST(count(*) FILTER (WHERE event_type = 'REMOVE_FROM_CART') AS INTEGER) AS remove_count, "
    "CAST(count(*) FILTER (WHERE event_type = 'PURCHASE') AS INTEGER) AS purchase_count "
    "FROM c WHERE close IS NOT NULL GROUP BY ALL), "
    "cf AS (SELECT * FROM channel_configs QUALIFY row_number() OVER (PARTITION BY channel ORDER BY config_offset DESC) = 1) "
    "SELECT p.* FROM p LEFT JOIN cf USING (channel) WHERE path_length > coalesce(cf.max_path_length, 3) "
    "AND coalesce(cf.past_purchases, 0) < 10")

ACTION_AMOUNT_TUMBLING_SQL = (
    "SELECT make_timestamp((event_time // 5000) * 5000 * 1000) AS window_start, "
    "make_timestamp(((event_time // 5000) + 1) * 5000 * 1000) AS window_end, "
    "CAST(sum(data.amount) AS BIGINT) AS total FROM user_actions WHERE data.amount IS NOT NULL "
    "GROUP BY event_time // 5000")

ACTION_COUNT_CHANGELOG_SQL = (
    "WITH c AS (SELECT user_id, count(*) AS k FROM user_actions GROUP BY user_id) "
    "SELECT true AS is_add, user_id, CAST(n AS BIGINT) AS n FROM c, range(1, k + 1) AS t(n) "
    "UNION ALL SELECT false, user_id, CAST(n AS BIGINT) FROM c, range(1, k) AS t(n)")

PURCHASE_ACTIONS_STREAM_SQL_SQL = (
    "SELECT user_id, channel, event_time, data.product_id AS product_id, "
    "data.price * data.amount AS total FROM user_actions WHERE event_type = 'PURCHASE'")

_WORDS = ("w AS (SELECT unnest(string_split(lower(line), ' ')) AS word FROM "
          "(SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL))")

WORD_COUNT_SQL = f"WITH {_WORDS} SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word"
WORD_COUNT_OBSERVED_SQL = WORD_COUNT_SQL
RUNNING_WORD_COUNT_SQL = (f"WITH {_WORDS}, c AS (SELECT word, count(*) AS k FROM w WHERE word <> '' "
                          f"GROUP BY word) SELECT word, CAST(n AS BIGINT) AS n FROM c, range(1, k + 1) AS t(n)")
