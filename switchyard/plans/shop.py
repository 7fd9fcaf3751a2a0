"""Shop-side jobs: order/goods joins, income per user, replication into wide-column cells,
change capture, nested app-usage records and delimited order files.

Orders are the large side and goods a bounded dimension. Every join broadcasts the goods
table after its size check; the outer joins that must keep goods without orders add them
from an anti-join against the distinct goods ids of the orders (a small aggregate), so the
orders are never shuffled for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.operators import relational as rel
from switchyard.sources import cells as wide
from switchyard.sources.tables import read_table

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("order_no", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("goods_id", T.LongType()),
    T.StructField("goods_money", T.DecimalType(12, 2)),
    T.StructField("total_money", T.DecimalType(12, 2)), T.StructField("status", T.IntegerType()),
    T.StructField("pay_type", T.IntegerType()), T.StructField("pay_from", T.IntegerType()),
    T.StructField("province", T.StringType()), T.StructField("created", T.TimestampType()),
])

APP_USAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("day", T.StringType()),
    T.StructField("begin_time", T.LongType()), T.StructField("end_time", T.LongType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("package", T.StringType()), T.StructField("active_time", T.LongType())]))),
])


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def _goods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "goods").select("goods_id", "name")


def orders_goods_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its goods record."""
    return rel.join_inner(_orders(spark, folder), _goods(spark, folder), "goods_id").select(
        "order_id", "goods_id", "name")


def orders_goods_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its goods name, or the text ``null`` without one."""
    return rel.join_left(_orders(spark, folder), _goods(spark, folder), "goods_id",
                         ["name"]).select("order_id", "goods_id", "name")


def orders_goods_right_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every goods record with each of its orders, goods without orders kept."""
    return rel.join_right(_orders(spark, folder), _goods(spark, folder), "goods_id").select(
        "order_id", "goods_id", "name")


def orders_goods_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of orders and goods; the key comes from whichever side exists."""
    return rel.join_full(_orders(spark, folder), _goods(spark, folder), "goods_id",
                         ["name"]).select("order_id", "goods_id", "name")


def orders_goods_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its goods id replaced by the goods name (null when unknown)."""
    return rel.broadcast_lookup(_orders(spark, folder), _goods(spark, folder), "goods_id",
                                "name", "goods_name").select(
        "order_id", "user_id", "total_money", "goods_name")


# Income per user over all orders.
INCOME_BY_USER_QUERY = "SELECT user_id, sum(total_money) AS income FROM {orders} GROUP BY user_id"


def income_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Income per user over all orders, as grouped SQL."""
    return spark.sql(INCOME_BY_USER_QUERY, orders=_orders(spark, folder))


def income_by_user_status(spark: SparkSession, folder: str, status: int = 1) -> DataFrame:
    """Income per user over the orders of one status."""
    return (_orders(spark, folder).where(F.col("status") == status).groupBy("user_id")
            .agg(F.sum("total_money").alias("income")))


def orders_full_pull_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the order table into cells of family ``f`` keyed by order id."""
    return wide.load_cells(_orders(spark, folder), "order_id", "f")


def cells_scan_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows rebuilt from the cells of family ``f``; equals the order table."""
    cells = orders_full_pull_cells(spark, folder)
    return wide.scan_cells(cells, "f", ORDERS_SCHEMA, "order_id")


def cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    """Captured row changes with their running replication flow."""
    routed = wide.cdc_route(read_table(spark, folder, "binlog_changes"),
                            read_table(spark, folder, "sync_flows"))
    return routed.select("change_id", "database", "table_name", "change_type", "flow_id",
                         "target", "family", "uppercase", "key_columns", "commit_batch")


def cdc_apply_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Captured INSERTs applied to the flows' wide-column targets as cells."""
    routed = wide.cdc_route(read_table(spark, folder, "binlog_changes"),
                            read_table(spark, folder, "sync_flows"))
    return wide.cdc_apply(routed).select("target", "row_key", "family", "qualifier", "value")


def read_app_usage(spark: SparkSession, path: str) -> DataFrame:
    """Nested app-usage records read with their declared schema (missing fields null)."""
    return spark.read.schema(APP_USAGE_SCHEMA).parquet(path)


def flatten_app_usage(records: DataFrame) -> DataFrame:
    """One row per app entry of every record, with its 0-based position."""
    return records.select("user_id", "day", "begin_time", "end_time",
                          F.posexplode("data").alias("pos", "entry")).select(
        "user_id", "day", "begin_time", "end_time", F.col("pos").cast("int").alias("pos"),
        "entry.package", "entry.active_time")


def app_usage_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Nested app-usage records flattened to one row per app entry."""
    return flatten_app_usage(read_app_usage(spark, f"{folder.rstrip('/')}/app_usage.parquet"))
