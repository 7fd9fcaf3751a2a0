"""Counting keys of all documents without a row per key.

Documents are stored as *batches*: some hundred thousand words each, every word a number in the
batch's own list of word hashes. A batch asks for the corpus-wide counts of its keys (words, word
pairs, MinHash bands) with one packed array for each part of the key space; a part adds up what
all batches brought and answers each in the order it asked. A key that a third of all documents
hold therefore arrives once per batch, and rows stay few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import Words, split_words, text_blocks
from switchyard.session import cut_lineage

BATCH_WORDS = 900_000
PART_KEYS = 1_500_000

_BATCH = "batch long, held_out boolean, ids array<long>, bounds binary, vocabulary binary, codes binary, n_words long"
_ASKED = "kind int, part int, batch long, keys binary, counts binary"
_ANSWER = "kind int, part int, batch long, counts binary, n_keys long, total long"


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers as compressed byte planes."""
    wide = values.astype(np.uint64 if len(values) and int(values.max()) >> 32 else np.uint32)
    planes = wide.view(np.uint8).reshape(len(wide), wide.itemsize).T
    return bytes([wide.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    size = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64 if size == 8 else np.uint32).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit values as their differences."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed), dtype=np.uint64)


def ascending(values: np.ndarray) -> np.ndarray:
    """The places of 64-bit hashes in ascending order, those of equal ones in order.

    Plain numbers sort several times faster than places by their values, so each hash is sorted with
    its place in its lower bits. Where hashes differ in the bits lost only, all are sorted by value."""
    if not len(values):
        return np.zeros(0, np.int64)
    places, least = len(values).bit_length(), values.min()
    lost = max(0, int(values.max() - least).bit_length() + places - 64)
    joined = (values - least) >> np.uint64(lost) << np.uint64(places)
    joined |= np.arange(len(values), dtype=np.uint64)
    joined.sort()
    joined &= np.uint64((1 << places) - 1)
    order = joined.view(np.int64)
    ordered = values[order]
    return np.argsort(values, kind="stable") if (ordered[1:] < ordered[:-1]).any() else order


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes among ``values``, ascending, and each value's place among them."""
    order = ascending(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], which


class Batch:
    """One stored batch: ``words`` are the hashes of all its words, text after text."""

    def __init__(self, row: dict):
        self.id, self.held_out, self.ids = row["batch"], row["held_out"], row["ids"]
        self.bounds = unpack(row["bounds"]).astype(np.int64)
        self.vocabulary = unpack_sorted(row["vocabulary"])
        self.codes = unpack(row["codes"])

    @property
    def words(self) -> np.ndarray:
        return self.vocabulary[self.codes]


def store_batches(docs: DataFrame, word_bytes: np.ndarray, last: int | None = None) -> DataFrame:
    """The texts of ``docs`` (``doc_id`` long, ``text``, ``held_out`` boolean) as batches, which hold
    either held-out documents or others. ``last`` is a word hash put after every text."""
    word_bytes, end = word_bytes.copy(), np.array([] if last is None else [last], np.uint64)

    def run(batches):
        task, made = TaskContext.get().partitionId(), 0
        waiting = {False: [], True: []}

        def flush(held: bool) -> pa.RecordBatch:
            nonlocal made
            ids, counts, words = (sum((x[0] for x in waiting[held]), []), np.concatenate([x[1] for x in waiting[held]]),
                                  np.concatenate([x[2] for x in waiting[held]]))
            waiting[held] = []
            vocabulary, codes = numbered(words)
            made += 1
            return pa.RecordBatch.from_pylist([{
                "batch": (task << 32) + made, "held_out": held, "ids": ids,
                "bounds": pack(np.append(0, np.cumsum(counts))), "vocabulary": pack_sorted(vocabulary),
                "codes": pack(codes), "n_words": len(words)}], schema)

        for rows in batches:
            held_out = np.array(rows.column("held_out").to_pylist(), bool)
            for first, texts in text_blocks(rows.column("text")):
                words = split_words(texts, word_bytes)
                hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], len(end)), np.resize(end, len(texts) * len(end)))
                counts = np.diff(words.bounds) + len(end)
                some = held_out[first:first + len(texts)]
                ids = np.array(rows.column("doc_id").slice(first, len(texts)).to_pylist(), object)
                for held in (False, True):
                    if (some == held).any():
                        waiting[held].append((ids[some == held].tolist(), counts[some == held],
                                              hashes[np.repeat(some == held, counts)]))
                        if sum(len(x[2]) for x in waiting[held]) >= BATCH_WORDS:
                            yield flush(held)
        for held in (False, True):
            if waiting[held]:
                yield flush(held)

    schema = pa.schema([("batch", pa.int64()), ("held_out", pa.bool_()), ("ids", pa.list_(pa.int64())),
                        ("bounds", pa.binary()), ("vocabulary", pa.binary()), ("codes", pa.binary()),
                        ("n_words", pa.int64())])
    return cut_lineage(docs.select("doc_id", "text", "held_out").mapInArrow(run, _BATCH))


def batches_of(rows: pa.RecordBatch | pa.Table) -> Iterator[Batch]:
    for row in rows.to_pylist():
        yield Batch(row)


Keys = Callable[[Batch], list[tuple[np.ndarray, np.ndarray]]]


def count_keys(stored: DataFrame, keys: Keys) -> DataFrame:
    """Corpus-wide counts for what ``keys`` gives of each batch: for every kind the distinct keys,
    ascending, and the batch's counts of them. Each part's ``n_keys`` with a count and their
    ``total`` stand in a row of their own, of batch -1."""
    words = stored.agg(F.sum("n_words")).first()[0] or 0
    bits = max(0, int(words // PART_KEYS).bit_length())

    def ask(batches):
        for rows in batches:
            for batch in batches_of(rows):
                out = []
                for kind, (found, counts) in enumerate(keys(batch)):
                    part = (found >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(found), np.int64)
                    edges = np.flatnonzero(np.diff(part, prepend=-1))
                    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(found)]):
                        out.append((kind, int(part[a]), batch.id, pack_sorted(found[a:b]), pack(counts[a:b])))
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                    ["kind", "part", "batch", "keys", "counts"])

    def add(key, rows):
        asked = [unpack_sorted(x) for x in rows.column("keys").to_pylist()]
        brought = np.concatenate([unpack(x) for x in rows.column("counts").to_pylist()]).astype(np.int64)
        _, which = numbered(np.concatenate(asked))
        totals = np.bincount(which, brought).astype(np.int64)
        answers = np.split(totals[which], np.cumsum([len(x) for x in asked])[:-1])
        n = len(asked)
        return pa.table({
            "kind": pa.array([key[0].as_py()] * (n + 1), pa.int32()), "part": pa.array([key[1].as_py()] * (n + 1), pa.int32()),
            "batch": pa.array([*rows.column("batch").to_pylist(), -1], pa.int64()),
            "counts": pa.array([*map(pack, answers), None], pa.binary()),
            "n_keys": pa.array([0] * n + [int((totals > 0).sum())], pa.int64()),
            "total": pa.array([0] * n + [int(totals.sum())], pa.int64())})

    return cut_lineage(stored.mapInArrow(ask, _ASKED).groupBy("kind", "part").applyInArrow(add, _ANSWER))


def with_counts(stored: DataFrame, answers: DataFrame, use: Callable[[Batch, list[np.ndarray]], pa.Table],
                schema: str, kinds: int) -> DataFrame:
    """What ``use`` makes of each batch and the counts of its keys, kind by kind."""

    def run(left, right):
        order = sorted(zip(right.column("kind").to_pylist(), right.column("part").to_pylist(),
                           right.column("counts").to_pylist()), key=lambda x: x[:2])
        counts = [[np.zeros(0, np.int64)] for _ in range(kinds)]
        for kind, _, packed in order:
            counts[kind].append(unpack(packed).astype(np.int64))
        return use(next(batches_of(left)), [np.concatenate(x) for x in counts])

    return stored.groupBy("batch").cogroup(
        answers.where("batch >= 0").join(stored.select("batch"), "batch", "left_semi").groupBy("batch")).applyInArrow(run, schema)
