"""Scoring texts by an interpolated word-pair language model.

The probability of a word after another mixes three estimates: how often the pair follows the
first word, how often the word occurs at all, and an even share for every known word and one
unknown. The mixture depends on how often the first word was seen, in steps of powers of two; its
weights are learned by expectation-maximisation on the same documents as the counts, each taken
out of the counts while it is looked at, as if it were new.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.tokens import Batch, count_keys, store_batches, with_counts
from switchyard.llm.words import BLANK_SEPARATED, mix
from switchyard.session import finished_shuffles_deleted

END = 0x5BD1E995A5A5A5A5
# Learning sees estimates in steps of a quarter of a power of two.
_STEPS, _ROUNDS = 4, 60
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def _pairs(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word with the one before it, and the place of that one; a text's first word
    follows the end of another."""
    words = batch.words
    before = np.roll(batch.codes, 1)
    before[batch.bounds[:-1]] = np.searchsorted(batch.vocabulary, np.uint64(END))
    return mix(batch.vocabulary[before] * np.uint64(3) + words), before


def _keys(batch: Batch) -> list[tuple[np.ndarray, np.ndarray]]:
    learned = 0 if batch.held_out else 1
    pairs, counts = np.unique(_pairs(batch)[0], return_counts=True)
    return [(batch.vocabulary, learned * np.bincount(batch.codes, minlength=len(batch.vocabulary))),
            (pairs, learned * counts)]


def _in_own_text(batch: Batch, codes: np.ndarray) -> np.ndarray:
    """For each word how often its text holds the same of ``codes``, which has one for each word."""
    texts = np.repeat(np.arange(len(batch.bounds) - 1), np.diff(batch.bounds))
    _, which, counts = np.unique(texts * (int(codes.max()) + 1) + codes, return_inverse=True, return_counts=True)
    return counts[which]


def _estimates(batch: Batch, counts: list[np.ndarray], total: int, as_new: bool = False):
    """For each word its count, its context's count, and the pair and word estimates; ``as_new``
    takes what the word's own text brought off all counts."""
    pairs, before = _pairs(batch)
    which = np.unique(pairs, return_inverse=True)[1]
    word, context, both = counts[0][batch.codes], counts[0][before], counts[1][which]
    if as_new:
        own, lengths = _in_own_text(batch, batch.codes), np.diff(batch.bounds)
        own_before = np.roll(own, 1)
        own_before[batch.bounds[:-1]] = 1  # a text has one end
        word, context, both = word - own, context - own_before, both - _in_own_text(batch, which)
        total = total - np.repeat(lengths, lengths)
    return word, context, both / np.maximum(context, 1), word / np.maximum(total, 1)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.frexp(context.astype(float))[1]


def _learn(cells: np.ndarray, even: float) -> np.ndarray:
    """Mixture weights by bucket from rows of bucket, pair estimate, word estimate and number."""
    weights = np.full((65, 3), 1 / 3)
    for bucket in np.unique(cells[:, 0]).astype(int):
        _, pair, word, number = cells[cells[:, 0] == bucket].T
        parts = np.column_stack([pair, word, np.full(len(pair), even)])
        for _ in range(_ROUNDS):
            shares = parts * weights[bucket]
            shares /= shares.sum(axis=1, keepdims=True)
            weights[bucket] = (number @ shares + 0.01) / (number.sum() + 0.03)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``, ``held_out``): ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the runs without white space, A-Z lower-cased, and one end. All counts and the
    mixture come from all rows that are not held out. ``score`` is the model's log10
    probability of the whole text, ``base_score`` that of single words with 0.1 added to every
    count. Null and empty texts are an end only. Repeated rows count, and are scored, as often as
    they occur. If all rows are held out, the three estimates weigh the same."""
    stored = store_batches(docs, BLANK_SEPARATED, END)
    answers = count_keys(stored, _keys)
    sums = answers.where("batch < 0 and kind = 0").agg(F.sum("total"), F.sum("n_keys")).first()
    total, known = int(sums[0] or 0), int(sums[1] or 0)
    even = 1 / (known + 1)

    def cells(batch: Batch, counts: list[np.ndarray]) -> pa.Table:
        _, context, pair, word = _estimates(batch, counts, total, as_new=True)
        steps = [np.where(x > 0, np.round(np.log2(np.maximum(x, 1e-30)) * _STEPS), 1).astype(np.int64) for x in (pair, word)]
        found, number = np.unique(np.column_stack([_bucket(context), *steps]), axis=0, return_counts=True)
        return pa.table({"bucket": found[:, 0], "pair": found[:, 1], "word": found[:, 2], "n": number})

    seen = with_counts(stored.where("not held_out"), answers, cells, "bucket long, pair long, word long, n long", 2)
    with finished_shuffles_deleted(docs.sparkSession):  # scoring shuffles the batches once more
        grid = seen.groupBy("bucket", "pair", "word").agg(F.sum("n").cast("double")).collect()
    grid = np.array([tuple(row) for row in grid], float).reshape(-1, 4)
    grid[:, 1:3] = np.where(grid[:, 1:3] > 0, 0, 2 ** (grid[:, 1:3] / _STEPS))
    weights = _learn(grid, even)

    def scores(batch: Batch, counts: list[np.ndarray]) -> pa.Table:
        count, context, pair, word = _estimates(batch, counts, total)
        mixed = weights[_bucket(context)]
        each = np.log10(mixed[:, 0] * pair + mixed[:, 1] * word + mixed[:, 2] * even)
        base = np.log10((count + 0.1) / (total + 0.1 * (known + 1)))
        texts = batch.bounds[:-1]
        return pa.table({
            "doc_id": pa.array(batch.ids, pa.int64()), "held_out": pa.array([batch.held_out] * len(texts), pa.bool_()),
            "n_tokens": np.diff(batch.bounds), "n_known": np.add.reduceat((count > 0).astype(np.int64), texts),
            "base_score": np.add.reduceat(base, texts), "score": np.add.reduceat(each, texts)})

    return with_counts(stored, answers, scores, _SCORES, 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
