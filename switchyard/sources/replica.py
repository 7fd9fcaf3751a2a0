"""A stored copy of a database table, kept equal to its source by captured row changes.

Every value is stored with the number of the change that wrote it, and every row with the numbers of
its last write, last deletion and last full write. Two states of a row merge by taking the newest of each,
so changes may come late, repeatedly or in any cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.sources.store import Store

VERSION = "struct<change: long, pos: int>"


def replica_store(spark: SparkSession, path: str, key: str, buckets: int = 16) -> Store:
    """A table in ``buckets`` partitions by key; choose so many that one fits a few tasks."""
    return Store(spark, path, F.pmod(F.xxhash64(key), F.lit(buckets)))


def _states(rows: DataFrame, key: str, schema: T.StructType, version: Column, put: Column, gone: Column,
            whole: Column, named, value) -> DataFrame:
    """Row states: ``put``, ``gone`` and ``whole`` tell which marks a row sets; ``named(c)`` whether it
    writes column ``c``, to ``value(c)``."""
    mark = version.cast(VERSION)
    columns = [F.when(named(f.name), F.struct(mark.alias("v"), value(f).alias("x"))).alias(f.name)
               for f in schema.fields if f.name != key]
    return rows.select(F.col(key), F.when(put, mark).alias("_put"), F.when(gone, mark).alias("_gone"),
                       F.when(whole, mark).alias("_whole"), *columns)


def load(store: Store, table: DataFrame, key: str) -> None:
    """Store the full load. It counts as written before any change."""
    yes, no = F.lit(True), F.lit(False)
    first = F.struct(F.lit(-1).cast("long").alias("change"), F.lit(0).alias("pos"))
    store.append(_states(table, key, table.schema, first, yes, no, yes, lambda c: yes, lambda f: F.col(f.name)), "load", 0)


def states_of_changes(changes: DataFrame, key: str, schema: T.StructType) -> DataFrame:
    """Row states that captured changes (``change_id, change_type, data``) lead to. An INSERT writes the
    whole row, columns that it doesn't name as null; an UPDATE only the named ones; a DELETE removes the row.
    Entries without a whole-number key are skipped; a text that doesn't fit its column is null."""
    rows = changes.select("change_id", F.upper("change_type").alias("kind"), F.posexplode("data").alias("pos", "row"))
    text = F.try_element_at("row", F.lit(key))
    rows = rows.where(text.rlike(r"^\s*[+-]?[0-9]+\s*$")).withColumn(key, text.try_cast("long")).where(
        F.col(key).isNotNull() & F.col("kind").isin("INSERT", "UPDATE", "DELETE"))
    version = F.struct(F.col("change_id").alias("change"), F.col("pos"))
    is_delete = F.col("kind") == "DELETE"
    return _states(rows, key, schema, version, ~is_delete, is_delete, F.col("kind") != "UPDATE",
                   lambda c: ~is_delete & F.map_contains_key("row", F.lit(c)),
                   lambda f: F.try_element_at("row", F.lit(f.name)).try_cast(f.dataType))


def apply_changes(store: Store, changes: DataFrame, key: str, schema: T.StructType, writer: str, batch: int) -> None:
    """Merge captured changes into the stored table. Only the partitions of changed keys are rewritten."""
    if store.is_done(writer, batch):
        return
    new = states_of_changes(changes, key, schema).persist()
    try:
        parts = store.parts_of(new)
        stored = store.read(parts)
        both = new if stored is None else stored.unionByName(new)
        store.replace(both.groupBy(key).agg(*[F.max(c).alias(c) for c in new.columns if c != key]), parts, writer, batch)
    finally:
        new.unpersist()


def rows_now(store: Store, key: str, schema: T.StructType) -> DataFrame:
    """The table's rows: those written after their last deletion, each column as last written since the
    last full write."""
    states = store.read()
    there = F.col("_put").isNotNull() & (F.col("_gone").isNull() | (F.col("_put") > F.col("_gone")))
    # a deletion also clears all columns
    since = F.greatest("_whole", "_gone")
    return states.where(there).select(*[
        F.col(key).cast(f.dataType).alias(key) if f.name == key
        else F.when(since.isNull() | (F.col(f"`{f.name}`.v") >= since), F.col(f"`{f.name}`.x")).alias(f.name)
        for f in schema.fields])
