"""Stateful streaming operators kept in Spark's state store, for results that need no order of event times.

* :func:`running_word_counts` emits, for every word occurrence, the word's count so far.
* :func:`count_changelog_stream` emits a running count per key as retract/add rows.
* :func:`latest_rows` is the whole-row upsert: a streaming ``max_by`` aggregation.

State holds one count or row per key. Results that depend on the order of rows are kept in stored tables
instead (:mod:`switchyard.streaming.tables`), where a row may come at any time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

def _count_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
    (word,) = key
    k = sum(len(b) for b in batches)
    seen = state.get[0] if state.exists else 0
    state.update((seen + k,))
    yield pd.DataFrame({"word": word, "n": np.arange(seen + 1, seen + k + 1, dtype=np.int64)})


def running_word_counts(words: DataFrame) -> DataFrame:
    """Per occurrence of a word in a stream of ``word`` rows, its count so far."""
    return words.groupBy("word").applyInPandasWithState(
        _count_group, "word string, n long", "seen long", "append", GroupStateTimeout.NoTimeout)


def _changelog_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
    (user,) = key
    k = sum(len(b) for b in batches)
    seen = state.get[0] if state.exists else 0
    state.update((seen + k,))
    adds = np.arange(seen + 1, seen + k + 1, dtype=np.int64)
    retracts = np.arange(max(seen, 1), seen + k, dtype=np.int64)
    yield pd.DataFrame({"is_add": np.r_[np.ones(len(adds), bool), np.zeros(len(retracts), bool)],
                        "user_id": user, "n": np.r_[adds, retracts]})


def count_changelog_stream(actions: DataFrame, key: str = "user_id") -> DataFrame:
    """Running count per key as retract/add rows, one pair per new row."""
    return actions.select(key).groupBy(key).applyInPandasWithState(
        _changelog_group, f"is_add boolean, {key} string, n long", "seen long", "append",
        GroupStateTimeout.NoTimeout)


def latest_rows(stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Whole-row upsert per key on a stream: the row with the greatest ``order`` so far
    (a late row never replaces a newer one). Run in update mode."""
    row = F.struct(*[F.col(c) for c in columns])
    return (stream.groupBy(*keys).agg(F.max_by(row, F.struct(*order)).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in columns]))
