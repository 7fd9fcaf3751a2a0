"""Removal of repeated byte strings against a dictionary of all strings."""

import os
import random

import numpy as np

from switchyard.llm import suffixes
from tests.conftest import ODD as STORED


def _expected(docs):
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        i = -1 if i is None else i
        for k in range(len(data) - 49):
            s = data[k:k + 50]
            first[s] = min(first.get(s, i), i)
    rows = []
    for i, text in docs:
        data = (text or "").encode()
        hit = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < (-1 if i is None else i):
                hit[k:k + 50] = b"\1" * 50
        spans = sum(h and not (k and hit[k - 1]) for k, h in enumerate(hit))
        rows.append((str(i), spans, bytes(b for b, h in zip(data, hit) if not h)))
    return sorted(rows)


def _found(docs):
    return sorted((str(r.doc_id), len(r.spans), bytes(r.kept)) for r in suffixes.remove_repeats(docs).collect())


def test_merged_order_joins_equal_strings(monkeypatch):
    monkeypatch.setattr(suffixes, "SHARD_BYTES", 300)
    pick = random.Random(3)
    parts = ["".join(pick.choices("ab\0", k=n)).encode() * 3 for n in (40, 17, 60, 25, 16, 90, 33)]
    data = b"\0".join([*parts, b""])
    starts, differs = suffixes.merged_order(parts)
    strings = [data[s:s + 50] for s in starts]
    assert sorted(starts) == [a + k for a, p in zip(np.cumsum([0, *(len(p) + 1 for p in parts)]), parts) for k in range(len(p) - 49)]
    assert strings == sorted(strings)
    assert differs.tolist() == [not k or strings[k] != strings[k - 1] for k in range(len(strings))]


def test_merged_order_leaves_out_strings_found_once(monkeypatch):
    monkeypatch.setattr(suffixes, "SHARD_BYTES", 300)
    pick = random.Random(4)
    shared = "".join(pick.choices("abc", k=70))
    parts = [("".join(pick.choices("abc", k=n)) + shared[n:]).encode() for n in (0, 5, 11, 60)]
    data = b"\0".join([*parts, b""])
    every, _ = suffixes.merged_order(parts)
    strings = [data[s:s + 50] for s in every]
    starts, differs = suffixes.merged_order(parts, repeated=True)
    assert sorted(starts) == sorted(s for s, x in zip(every, strings) if strings.count(x) > 1)
    assert 0 < len(starts) < len(every) and differs.sum() == len({data[s:s + 50] for s in starts})


def test_repeated_strings_are_removed(spark):
    # Made-up texts: shared passages with other edges, copies, periodic and odd ones, repeated and missing ids.
    pick = random.Random(5)
    line = "".join(pick.choices("abcdefgh é\n", k=700))
    docs = [(k, line[a:a + n] + str(k) * 3 + line[b:b + 60]) for k, (a, n, b) in
            enumerate((pick.randint(0, 500), pick.randint(40, 200), pick.randint(0, 640)) for _ in range(60))]
    docs += [(60, "ab" * 400), (61, "ab" * 30), (62, " " * 49), (63, " " * 50), (64, " " * 51), (65, None), (66, ""),
             (70, line), (70, line), (70, line[100:300]), (None, line[50:130]), (None, line[50:130]), (71, line * 9)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert _found(table) == _expected(docs)
    assert _found(table.limit(0)) == []


def test_stored_documents(spark):
    docs = spark.read.parquet(os.path.join(STORED, "documents.parquet")).select("doc_id", "text")
    assert _found(docs) == _expected([tuple(r) for r in docs.collect()])


def test_the_shuffles_that_find_repeats_are_over_when_texts_are_read(spark):
    rows = [(1, "a passage of made-up text that stands in both of the documents"), (2, None),
            (3, "x a passage of made-up text that stands in both of the documents")]
    found = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "Aggregate" not in plan
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == {1: rows[0][1].encode(), 2: b"", 3: b"x "}
