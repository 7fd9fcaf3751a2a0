"""Repeated passages against a comparison of all pairs of paragraphs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from switchyard.llm.passages import paragraphs, repeated_passages
from switchyard.llm.words import LETTERS_AND_DIGITS, split_words


def _by_all_pairs(texts: dict[int, str]) -> set[tuple]:
    found = []
    for doc_id, text in texts.items():
        words, hashes = text.split(), split_words(pa.array([text]), LETTERS_AND_DIGITS).hashes
        for _, first, end in zip(*paragraphs(hashes, np.array([0, len(hashes)]))):
            found.append((doc_id, int(first), int(end - first), {tuple(words[k:k + 5]) for k in range(first, end - 4)}))
    label = list(range(len(found)))
    for i, one in enumerate(found):
        for j in range(i):
            common = len(one[3] & found[j][3])
            if label[i] != label[j] and common >= 0.8 * (len(one[3]) + len(found[j][3]) - common) - 1e-9:
                label = [label[j] if x == label[i] else x for x in label]
    classes = {}
    for x, one in zip(label, found):
        classes.setdefault(x, []).append(one[:3])
    return {(*one, *min(c)[:2], one[0] != min(c)[0]) for c in classes.values() if len({d for d, *_ in c}) > 1 for one in c}


def test_every_link_between_paragraphs_is_found(spark):
    # made-up texts: passages cut out of a few common ones, between words of their own
    pick = random.Random(3)
    common = [[f"c{pick.randrange(300)}" for _ in range(70)] for _ in range(12)]
    texts = {}
    for doc_id in range(150):
        words = []
        for _ in range(3):
            passage, first = pick.choice(common), pick.randrange(30)
            words += [f"own{pick.randrange(10**6)}" for _ in range(pick.randrange(3, 30))]
            words += passage[first:first + pick.randrange(18, 40)]
        texts[doc_id] = " ".join(words)
    expected = _by_all_pairs(texts)
    got = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert len(expected) > 500
    assert {tuple(r) for r in got.select("doc_id", "first_word", "n_words", "kept_doc_id", "kept_first_word", "removed").collect()} == expected


def test_words_said_over_and_over(spark):
    # made-up texts: within a paragraph the same runs return
    rows = [(1, "la " * 40), (2, "la " * 25), (3, "one two " * 15), (4, "two one " * 12), (None, "la " * 30), (5, "lone " * 30)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in got} == {(None, None), (1, None), (2, None), (3, 3), (4, 3)}
