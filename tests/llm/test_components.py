"""Connected components against plain merging of labels, and how much work their rounds are left with."""

from __future__ import annotations

import random

from switchyard.llm import components as module
from switchyard.llm.components import components


def _by_merging(links: list[tuple]) -> dict:
    root = {x: x for a, b in links if None not in (a, b) and a != b for x in (a, b)}
    for a, b in links:
        if a in root and b in root and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {x: low if r == high else r for x, r in root.items()}
    return root


def test_every_node_has_the_least_node_it_reaches(spark):
    pick = random.Random(5)
    chain = list(range(1000, 1040))
    mixed = pick.sample(range(2000, 2040), 40)
    links = [*zip(chain, chain[1:]), *zip(mixed, mixed[1:]), (7, 7), (8, None), (None, 9), (3, 2), (2, 3), (3, 2)]
    links += [(pick.randrange(300), pick.randrange(300)) for _ in range(140)]
    got = [tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).select("node", "root").collect()]
    expected = _by_merging(links)
    assert len(got) == len(expected)
    assert dict(got) == expected


def test_small_groups_are_done_before_the_rounds(spark, monkeypatch):
    left = []
    rounds = module._hung_on_roots
    monkeypatch.setattr(module, "_hung_on_roots", lambda links: left.append(links.count()) or rounds(links))
    links = [(10 * g + i, 10 * g + j) for g in range(50) for i in range(4) for j in range(i)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert left == [0]
    assert {(r["node"], r["root"]) for r in got} == {(10 * g + i, 10 * g) for g in range(50) for i in range(4)}
