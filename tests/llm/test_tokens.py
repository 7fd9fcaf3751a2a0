"""Ordering and numbering of hashes against numpy's own."""

from __future__ import annotations

import numpy as np
import pytest

from switchyard.llm.tokens import ascending, numbered

_PICK = np.random.default_rng(2)


@pytest.mark.parametrize("values", [
    np.zeros(0, np.uint64), np.zeros(5, np.uint64), np.array([2**64 - 1, 0, 2**64 - 1], np.uint64),
    _PICK.integers(0, 2**64, 5000, np.uint64),
    _PICK.integers(0, 2**64, 300, np.uint64)[_PICK.integers(0, 300, 5000)],
    # hashes that differ in their lowest bits only, far apart from another
    np.append(_PICK.integers(0, 50, 5000, np.uint64), np.uint64(2**64 - 1)),
], ids=["none", "one", "extremes", "distinct", "repeated", "close"])
def test_hashes_in_order(values):
    assert ascending(values).tolist() == np.argsort(values, kind="stable").tolist()
    for got, expected in zip(numbered(values), np.unique(values, return_inverse=True)):
        assert got.tolist() == expected.tolist()
