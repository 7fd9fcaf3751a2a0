"""The manifest against a plain recursive tree over the same rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from switchyard.llm import manifest


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _up(nodes):
    """All nodes' siblings and the root, by joining neighbours until one is left."""
    ways = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        joined, kept = [], []
        for i in range(0, len(nodes), 2):
            for k, other in ((i, i + 1), (i + 1, i)):
                if k < len(nodes) and other < len(nodes):
                    for m in members[k]:
                        ways[m].append(nodes[other])
            joined.append(_h(*nodes[i:i + 2]))
            kept.append(sum(members[i:i + 2], []))
        nodes, members = joined, kept
    return nodes[0], ways


def _expected(rows):
    groups = {}
    for doc_id, lang, leaf in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _up([r[2] for r in sorted(groups[g])]) for g in langs}
    root, above = _up([trees[g][0] for g in langs])
    return sorted((str(r[1] if r[0] else None), r[2], trees[g][0], root, _h(*way, *above[i]))
                  for i, g in enumerate(langs) for r, way in zip(sorted(groups[g]), trees[g][1]))


@pytest.mark.parametrize("width", [4, 1024])
def test_manifest_equals_a_plain_tree(spark, width):
    # Made-up rows: gaps, negative and very large ids, missing and repeated ids, repeated rows, a lone group.
    ids = [*range(0, 150, 3), -1, -70, 1 << 40, (1 << 62) + 5, None, None, None, 9, 9, 9, 64]
    rows = [(i, ("de", "en", None)[k % 3], _h(str(i), str(k % 2))) for k, i in enumerate(ids)] + [(5, "é", _h("5"))]
    table = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, lang string, leaf string, shown string")
    got = manifest.prove(table, width).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == _expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame([(k, None if k == 3 else "de", k, f"n{k}") for k in range(7)],
                                 "doc_id long, lang string, n_chars long, place string")
    now = docs.withColumn("found", F.when(F.col("doc_id") == 4, F.lit(None)).otherwise(F.col("n_chars")))
    rows = manifest.prove_rows(now, ["doc_id", "n_chars"], {"n_chars": "found"}).collect()
    assert {r.doc_id: r.verified for r in rows} == {k: k != 4 for k in range(7)}
    assert next(r.leaf for r in rows if r.doc_id == 2) == _h("1:21:2")


def test_an_empty_table_has_no_manifest(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string, shown string")
    assert manifest.prove(none).count() == 0
