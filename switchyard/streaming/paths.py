"""Purchase paths of a click stream, put right when events arrive late.

Events are stored by day, and each day is summed up by itself: the paths that begin and end in it, the
events up to its first purchase and those after its last. Joining the days' ends gives the paths that cross
midnight, so a late event means new sums for its own day only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchyard.plans.clicks import attach_configs
from switchyard.sources.topics import to_messages
from switchyard.streaming.tables import TOPIC, by_date

KINDS = {"VIEW_PRODUCT": "view_count", "ADD_TO_CART": "add_count", "REMOVE_FROM_CART": "remove_count",
         "PURCHASE": "purchase_count"}
KEYS = ("user_id", "channel")
PATH = (*KEYS, "purchase_time", "path_length", *KINDS.values())
DELAY_MS = 24 * 3_600_000
MOST_PAST_PURCHASES = 10


def pieces(events: DataFrame) -> DataFrame:
    """Counts of each day's events by the purchase that closes them, null after the day's last."""
    rows = events.withColumn("day", F.to_date(F.timestamp_millis("event_time")))
    onwards = Window.partitionBy(*KEYS, "day").orderBy("event_time").rangeBetween(0, Window.unboundedFollowing)
    closed = F.min(F.when(F.col("event_type") == "PURCHASE", F.col("event_time"))).over(onwards)
    counted = rows.withColumn("purchase_time", closed).groupBy(*KEYS, "day", "purchase_time").agg(
        F.count(F.lit(1)).alias("path_length"), *[F.count_if(F.col("event_type") == k).alias(n) for k, n in KINDS.items()])
    first = F.min("purchase_time").over(Window.partitionBy(*KEYS, "day"))
    return counted.withColumn("is_end", F.coalesce(F.col("purchase_time") == first, F.lit(True)))


def join_pieces(days: DataFrame) -> DataFrame:
    """All closed paths. Only a day's first and last piece can belong to others."""
    order = Window.partitionBy(*KEYS).orderBy("day", F.asc_nulls_last("purchase_time"))
    ends = days.where("is_end").withColumn(
        "path", F.count("purchase_time").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    sums = [F.sum(c).alias(c) for c in ("path_length", *KINDS.values())]
    joined = ends.groupBy(*KEYS, "path").agg(F.max("purchase_time").alias("purchase_time"), *sums)
    return joined.where(F.col("purchase_time").isNotNull()).select(*PATH).unionByName(days.where("not is_end").select(*PATH))


def purchase_paths(spark: SparkSession, root: str, configs: Callable[[], DataFrame], unit: str = "day"):
    """Keep the long purchase paths of a stream of user actions. Returns the handler of micro-batches, a
    function that reads the paths as they are now, and the table of published messages.

    A path is published as JSON once the latest event is a day past its purchase, and again if it changes.
    ``configs`` is read anew each time, so new configurations apply from the next batch on."""
    events = by_date(spark, f"{root}/events", F.timestamp_millis("event_time"), unit)
    days, published = (by_date(spark, f"{root}/{n}", "day", unit) for n in ("days", "published"))

    def read() -> DataFrame:
        paths = join_pieces(days.read())
        limits = attach_configs(paths.select("channel").distinct(), configs())
        long = paths.join(F.broadcast(limits), "channel").where(
            (F.col("path_length") > F.col("max_path_length")) & (F.col("past_purchases") < MOST_PAST_PURCHASES))
        return long.select(*[F.col(c).cast("int").alias(c) if c.endswith(("_length", "_count")) else F.col(c) for c in PATH])

    def handle(batch: DataFrame, number: int) -> None:
        rows = batch.where(F.col("event_type").isin(*KINDS))
        events.append(rows, TOPIC, number, once=rows.columns)
        touched = events.parts_of(rows)
        if touched:
            days.replace(pieces(events.read(touched)), touched, TOPIC, number)
        stored = events.parts()
        if stored:
            latest = events.read(stored[-1:]).agg(F.max("event_time")).first()[0]
            settled = read().where(F.col("purchase_time") <= latest - DELAY_MS)
            day = F.to_date(F.timestamp_millis(F.get_json_object("value", "$.purchase_time").cast("long")))
            published.append(to_messages(settled, "user_id", PATH).withColumn("day", day), TOPIC, number, once=["key", "value", "day"])

    return handle, read, published
