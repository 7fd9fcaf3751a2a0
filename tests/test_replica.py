"""The replica of the order table against a plain fold over the changes."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.plans import streams
from switchyard.plans.shop import ORDERS_SCHEMA
from switchyard.session import scratch_path
from switchyard.sources import replica
from tests.conftest import SMALL, assert_same_rows, rows_of_spark

NAMES = ORDERS_SCHEMA.fieldNames()


def _value(text, kind):
    if text is None or isinstance(kind, T.StringType):
        return text
    try:
        if isinstance(kind, T.DecimalType):
            return Decimal(text.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if isinstance(kind, T.TimestampType):
            return dt.datetime.fromisoformat(text.strip())
        return int(text)
    except (ValueError, InvalidOperation):
        return None


def _folded(orders, changes):
    rows = {r["order_id"]: r.asDict() for r in orders}
    for change in sorted(changes, key=lambda c: c["change_id"]):
        for entry in change["data"] or ():
            key = entry.get("order_id")
            kind = change["change_type"].upper()
            if key is None or not re.fullmatch(r"\s*[+-]?\d+\s*", key) or kind not in ("INSERT", "UPDATE", "DELETE"):
                continue
            if kind == "DELETE":
                rows.pop(int(key), None)
                continue
            row = dict.fromkeys(NAMES) if kind == "INSERT" else rows.get(int(key), dict.fromkeys(NAMES))
            named = {f.name: _value(entry[f.name], f.dataType) for f in ORDERS_SCHEMA.fields if f.name in entry}
            rows[int(key)] = {**row, **named, "order_id": int(key)}
    return [tuple(r[n] for n in NAMES) for r in rows.values()]


def _changes(spark):
    return spark.read.parquet(os.path.join(SMALL, "binlog_changes.parquet")).where(
        "database = 'shop' AND table_name = 'orders' AND NOT is_ddl")


def test_replica_equals_a_plain_fold(spark):
    orders = spark.read.parquet(os.path.join(SMALL, "shop_orders.parquet"))
    want = _folded(orders.collect(), _changes(spark).collect())
    assert_same_rows(rows_of_spark(streams.orders_replica(spark, SMALL)), want)


def test_changes_may_come_in_any_order_and_again(spark):
    orders = spark.createDataFrame([(k, f"n{k}", 1, 1, None, None, 0, 1, 1, "R01", None) for k in range(6)], ORDERS_SCHEMA)
    # Made-up changes: delete and write again, columns set twice, null values, broken keys and numbers.
    changes = [(1, "INSERT", [{"order_id": "7", "status": "2"}]), (2, "update", [{"order_id": "1", "status": "3", "province": None}]),
               (3, "DELETE", [{"order_id": "2"}, {"order_id": "7"}]), (4, "UPDATE", [{"order_id": "2", "order_no": "back"}]),
               (5, "UPDATE", [{"order_id": "1", "status": "x"}, {"order_id": "1", "user_id": "9"}]), (6, "INSERT", [{"order_id": " 3 ", "pay_type": "5"}]),
               (7, "UPDATE", [{"order_id": "4.5"}, {"status": "1"}]), (8, "DELETE", None), (9, "ALTER", [{"order_id": "5"}])]
    table = spark.createDataFrame(changes, "change_id long, change_type string, data array<map<string,string>>")
    want = _folded(orders.collect(), table.collect())
    store = replica.replica_store(spark, scratch_path(spark, "replica"), "order_id", buckets=3)
    replica.load(store, orders, "order_id")
    for batch, numbers in enumerate(([5, 6, 7], [1, 4, 9], [2, 3, 8], list(range(1, 10)))):
        replica.apply_changes(store, table.where(F.col("change_id").isin(numbers)), "order_id", ORDERS_SCHEMA, "changes", batch)
    assert_same_rows(rows_of_spark(replica.rows_now(store, "order_id", ORDERS_SCHEMA)), want)
