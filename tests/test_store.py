"""Stored tables: batches that come again, readers during a merge, few files per partition."""

import glob

import pytest
from pyspark.sql import functions as F

from switchyard.session import scratch_path
from switchyard.sources.store import Store


@pytest.fixture
def store(spark):
    return Store(spark, scratch_path(spark, "store"), F.col("day"))


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "day string, n int, v string")


def _all(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_batch_counts_once_and_rows_are_stored_once(spark, store):
    assert store.read() is None
    store.append(_rows(spark, ("a", 1, None), ("a", 1, "copy"), ("b", None, "x")), "w", 0, once=["n"])
    store.append(_rows(spark, ("a", 9, "again")), "w", 0)
    store.append(_rows(spark, ("a", 1, "late copy"), ("b", None, "late copy"), ("c", 3, "y")), "w", 1, once=["n"])
    assert [(r[0], r[1]) for r in sorted(store.read().collect(), key=str)] == [("a", 1), ("b", None), ("c", 3)]
    assert store.parts() == ["a", "b", "c"]
    assert _all(store.read(["c", "none"])) == [("c", 3, "y")]


def test_readers_go_on_while_files_are_merged(spark, store):
    for batch in range(4):
        store.append(_rows(spark, *[("a", 10 * batch + k, "x") for k in range(10)]).repartition(3), "w", batch)
    reader = store.read()
    store.compact(rows_per_file=25)
    assert len(reader.collect()) == 40 and _all(store.read()) == _all(reader)
    folders = store._latest()[1]["parts"]["a"]
    assert len(folders) == 1 and len(glob.glob(f"{store.path}/{folders[0]}/*.parquet")) <= 2
    number = store._latest()[0]
    store.compact()
    assert store._latest()[0] == number
    store.append(_rows(spark, ("a", 99, "late")), "w", 4)
    store.compact()
    assert len(store._latest()[1]["parts"]["a"]) == 1 and store.read().count() == 41
    assert len(store.unused()) == 6


def test_replaced_partitions(spark, store):
    store.append(_rows(spark, ("a", 1, "x"), ("b", 2, "y")), "w", 0)
    store.replace(_rows(spark, ("c", 3, "z")), ["a", "c"], "w", 1)
    store.replace(_rows(spark), ["b"], "w", 1)
    assert _all(store.read()) == [("b", 2, "y"), ("c", 3, "z")]
