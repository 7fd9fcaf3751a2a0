"""Ranked search against scores computed text by text."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from switchyard.llm import search
from switchyard.session import scratch_path
from tests.conftest import ODD as STORED

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _expected(docs, items, k):
    held = [(i, Counter(_terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, n_words = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    texts = {}
    for item, text in items:
        texts.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in texts.items():
        scored = []
        for (i, c), size in zip(held, sizes):
            m = 50 + (50 * size * n_docs) // n_words if n_words else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * ((10 ** 9 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0:
                scored.append((-score, i))
        rows += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def _search(spark, docs, items, k):
    path = scratch_path(spark, "index")
    search.build_index(docs, path)
    return sorted(tuple(r) for r in search.search(spark, path, items, k).collect())


@pytest.mark.parametrize("k", [1, 5, 50])
def test_ranks_equal_plain_scores(spark, monkeypatch, k):
    # Made-up texts over few words, so that scores tie and queries share pairs; some null, empty or long.
    pick = random.Random(k)
    words = [f"w{i}" for i in range(30)] + ["É", "Ab1", "the", "The"]
    docs = [(i, " ".join(pick.choices(words, range(len(words), 0, -1), k=pick.randint(0, 40)))) for i in range(300)]
    docs += [(300, None), (301, " ?! "), (302, "the " * 5000), (303, docs[0][1])]
    items = [(f"q{i}", " ".join(pick.sample(words, 6)) + " the w0 w1") for i in range(8)] + [("none", None), ("q1", "w7"), ("x", "zzz")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert _search(spark, table, spark.createDataFrame(items, "item_id string, text string"), k) == _expected(docs, items, k)


def test_pair_bounds_skip_documents_without_losing_any(spark):
    docs = [(i, "a b") for i in range(5)] + [(i, "a x" if i % 2 else "b y") for i in range(5, 200)]
    items = [("1", "a b"), ("2", "a b x")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    assert _search(spark, table, spark.createDataFrame(items, "item_id string, text string"), 3) == _expected(docs, items, 3)


def test_stored_documents_and_empty_tables(spark):
    docs = spark.read.parquet(os.path.join(STORED, "documents.parquet")).select("doc_id", "text")
    items = spark.read.parquet(os.path.join(STORED, "benchmark.parquet"))
    want = _expected([tuple(r) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    assert _search(spark, docs, items, 50) == want
    assert _search(spark, docs.limit(0), items, 50) == _search(spark, docs, items.limit(0), 50) == []


def test_index_files_hold_few_blocks(spark):
    docs = [(i, f"common word{i % 7} only{i}") for i in range(30)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 1)  # a block for each text
    try:
        path = scratch_path(spark, "index")
        search.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), path)
    finally:
        spark.conf.set(setting, before)
    files = [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == len(docs) and max(files) <= search.FILE_BLOCKS
    items = [("a", "common word3"), ("b", "only5")]
    got = search.search(spark, path, spark.createDataFrame(items, "item_id string, text string"), 10)
    assert sorted(tuple(r) for r in got.collect()) == _expected(docs, items, 10)
