"""Click-stream jobs: channel configuration, purchase paths, tumbling sums, running counts as
a changelog, and a streaming SQL projection.

User actions are skewed (a few users hold most events), so every per-user sequence runs
through the slice helpers of :mod:`switchyard.operators.ordered`, and per-user expansions are
generated in chunks spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import sequences
from switchyard.operators.dims import bounded_broadcast
from switchyard.sources.tables import read_table

# Defaults of a channel without configuration.
DEFAULT_PAST_PURCHASES = 0
DEFAULT_MAX_PATH_LENGTH = 3
WINDOW = "5 seconds"


def latest_configs(configs: DataFrame) -> DataFrame:
    """The latest configuration per exact channel text (greatest config offset)."""
    row = F.struct("register_date", "past_purchases", "max_path_length")
    return configs.groupBy("channel").agg(F.max_by(row, F.col("config_offset")).alias("c")).select(
        "channel", "c.register_date", "c.past_purchases", "c.max_path_length")


def attach_configs(channels: DataFrame, configs: DataFrame) -> DataFrame:
    """Channels with their latest configuration, defaults where none exists."""
    joined = channels.join(bounded_broadcast(latest_configs(configs)), "channel", "left")
    return joined.select(
        "channel", "register_date",
        F.coalesce("past_purchases", F.lit(DEFAULT_PAST_PURCHASES)).cast("int").alias("past_purchases"),
        F.coalesce("max_path_length", F.lit(DEFAULT_MAX_PATH_LENGTH)).cast("int").alias("max_path_length"))


def channel_config_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel seen in the click stream with its latest configuration or defaults."""
    channels = read_table(spark, folder, "user_actions").select("channel").distinct()
    return attach_configs(channels, read_table(spark, folder, "channel_configs"))


def purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase paths longer than their channel's limit, with their event-type counts."""
    events = read_table(spark, folder, "user_actions").dropDuplicates()
    configs = latest_configs(read_table(spark, folder, "channel_configs"))
    return sequences.purchase_paths(events, configs, default_past=DEFAULT_PAST_PURCHASES,
                                    default_limit=DEFAULT_MAX_PATH_LENGTH)


def tumbling_amounts(actions: DataFrame, size: str = WINDOW) -> DataFrame:
    """Sum of item amounts per tumbling event-time window."""
    rows = actions.where(F.col("data.amount").isNotNull()).withColumn(
        "ts", F.timestamp_millis(F.col("event_time")))
    g = rows.groupBy(F.window("ts", size).alias("w")).agg(
        F.sum("data.amount").cast("long").alias("total"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total")


def action_amount_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Total item amounts of user actions per 5-second event-time window."""
    return tumbling_amounts(read_table(spark, folder, "user_actions"))


def count_changelog(actions: DataFrame, key: str = "user_id", partitions: int = 8) -> DataFrame:
    """A running count per key as a changelog: each new row retracts the previous count and
    adds the new one (``is_add`` false/true)."""
    counts = actions.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    adds = sequences.expand_counts(counts, [key], "_n", partitions=partitions).select(
        F.lit(True).alias("is_add"), key, "n")
    retracts = sequences.expand_counts(counts.withColumn("_n", F.col("_n") - 1), [key], "_n",
                                       partitions=partitions).select(
        F.lit(False).alias("is_add"), key, "n")
    return adds.unionByName(retracts)


def action_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of actions per user emitted as a retract/add changelog."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return count_changelog(read_table(spark, folder, "user_actions"), partitions=partitions)


# Purchases projected from the click stream; append-only, so it runs on a stream as well.
PURCHASE_PROJECTION = (
    "SELECT user_id, channel, event_time, data.product_id AS product_id, "
    "data.price * data.amount AS total FROM {actions} WHERE event_type = 'PURCHASE'")


def purchase_projection(spark: SparkSession, actions: DataFrame) -> DataFrame:
    return spark.sql(PURCHASE_PROJECTION, actions=actions)


def purchase_actions_stream_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only SQL projection of purchase events from the click stream."""
    return purchase_projection(spark, read_table(spark, folder, "user_actions"))
