"""Finding passages that repeat across documents, wherever they stand in them.

Texts are cut into overlapping *paragraphs* whose ends depend on the words around them only, not on
line breaks or places: a repeated passage falls into the same paragraphs in every document. Any
stretch of 50 words contains one. Paragraphs most of whose five-word runs occur in several documents
are compared if they share one of their rarest runs, which all similar ones do, and linked ones form
classes, of which one copy stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.components import components
from switchyard.llm.tokens import Batch, ascending, count_keys, pack, store_batches, with_counts
from switchyard.llm.words import LETTERS_AND_DIGITS, mix
from switchyard.session import finished_shuffles_deleted, scratch_path

SHINGLE = 5
# A paragraph runs from one break to the first that is LEAST words on; breaks are at most GAP apart.
LEAST, GAP = 20, 12
# Runs are told apart by the upper 48 bits of their hashes.
_NAME = np.uint64(0xFFFFFFFFFFFF0000)
_CACHED = 1 << 15  # so many hashes at a time stay in a core's cache
_COMMON = 0x7FFF  # runs in more texts than this are equally common
_PLACES = "_key long, _key_2 long, doc_id long, first_word long, n_words long, batch long, _at long"
_SETS = "node long, _runs array<long>, _bits long, _bits_2 long"
_LISTED = "kind int, part int, batch long, counts binary, n_keys long, total long"


def _reach(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (least or greatest) over every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def _shingled(words: np.ndarray) -> np.ndarray:
    out = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for at in range(0, len(out), _CACHED):
        some = out[at:at + _CACHED]
        for k in range(SHINGLE):
            some = mix(some + words[at + k:at + k + len(some)])
        out[at:at + _CACHED] = some
    return out


def paragraphs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of every paragraph; text ``i`` is ``words[bounds[i]:bounds[i + 1]]``.

    A break lies before a word whose pair with the next has the least hash of some ``GAP``
    consecutive ones in the text, and at the text's ends."""
    if len(words) < LEAST:
        return (np.zeros(0, np.int64),) * 3
    pairs = mix(words * np.uint64(3) + np.roll(words, -1))
    least = _reach(pairs, GAP, np.minimum)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    least[np.arange(len(least)) + GAP >= ends[:len(least)]] = 0  # stretches that leave the text
    edge = np.zeros(GAP - 1, np.uint64)
    chosen = _reach(np.concatenate([edge, least, edge]), GAP, np.maximum) == pairs
    breaks = np.union1d(np.flatnonzero(chosen), bounds)
    at = np.searchsorted(breaks, breaks + LEAST)
    first, end = breaks[at < len(breaks)], breaks[at[at < len(breaks)]]
    text = np.searchsorted(bounds, first, "right") - 1
    inside = end <= bounds[np.minimum(text + 1, len(bounds) - 1)]
    return text[inside], first[inside], end[inside]


def _runs(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs, ascending; the places of all runs in that order, and for each of these the
    number of its run."""
    runs = shingles & _NAME
    order = ascending(runs)
    ordered = runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return ordered[new], order, np.cumsum(new) - 1


def _keys(batch: Batch) -> list[tuple[np.ndarray, np.ndarray]]:
    """The batch's runs and in how many of its texts each begins."""
    found, order, number = _runs(_shingled(batch.words))
    text = np.repeat(np.arange(len(batch.bounds) - 1), np.diff(batch.bounds))[order]
    first = (np.diff(number, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
    return [(found, np.bincount(number[first], minlength=len(found)))]


def _shared(threshold: float):
    """The paragraphs that may repeat. One similar to another document's has ``threshold`` of its runs
    there; one similar to such a paragraph still lacks at most twice as many."""

    def use(batch: Batch, counts: list[np.ndarray]) -> pa.Table:
        words = batch.words
        text, first, end = paragraphs(words, batch.bounds)
        shingles = _shingled(words)
        _, order, number = _runs(shingles)
        # a paragraph may hold the run earlier too
        again = (np.diff(number, prepend=-1) == 0) & (np.diff(order, prepend=0) < LEAST + GAP)
        alone = np.empty(len(order), bool)
        alone[order] = (counts[0] < 2)[number] & ~again
        lone = np.concatenate([[0], np.cumsum(alone)])
        last = end - SHINGLE + 1
        at = np.flatnonzero(lone[last] - lone[first] <= 2 * (1 - threshold) * (last - first) + 1e-9)
        text, first, end, last = text[at], first[at], end[at], last[at]
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles * np.uint64(k)), dtype=np.uint64)])
                for k in (1, 3)]
        return pa.table({
            "_key": (sums[0][last] - sums[0][first]).view(np.int64),
            "_key_2": (sums[1][last] - sums[1][first]).view(np.int64),
            "doc_id": pa.array(batch.ids, pa.int64()).take(pa.array(text)),
            "first_word": first - batch.bounds[text], "n_words": end - first,
            "batch": np.full(len(at), batch.id), "_at": first})

    return use


def _listed(rows: pa.Table) -> pa.Table:
    """The chosen paragraphs of one batch as packed lists: their places, lengths and nodes."""
    return pa.table({
        "kind": pa.array([1, 2, 3], pa.int32()), "part": pa.array([0] * 3, pa.int32()),
        "batch": rows.column("batch").slice(0, 1).to_pylist() * 3,
        "counts": pa.array([pack(rows.column(c).to_numpy()) for c in ("_at", "n_words", "node")], pa.binary()),
        "n_keys": pa.array([0] * 3, pa.int64()), "total": pa.array([0] * 3, pa.int64())})


def _sets(batch: Batch, counts: list[np.ndarray]) -> pa.Table:
    """The distinct runs of the chosen paragraphs, those in the fewest texts first, and 128 bits of
    which each run sets one."""
    in_texts, first, n_words, nodes = counts
    found, order, number = _runs(_shingled(batch.words))
    ranked = (np.minimum(in_texts, _COMMON).astype(np.uint64) << np.uint64(48) | found >> np.uint64(16)).view(np.int64)
    run = np.empty(len(order), np.int64)
    run[order] = ranked[number]
    last = first + n_words - SHINGLE + 1
    none = np.iinfo(np.int64).max
    slots = first[:, None] + np.arange(int((last - first).max(initial=0)))
    runs = np.where(slots < last[:, None], run[np.minimum(slots, len(run) - 1)] if len(first) else none, none)
    runs.sort(axis=1)
    kept = runs != none
    kept[:, 1:] &= runs[:, 1:] != runs[:, :-1]
    bit = np.where(kept, np.int64(1) << (runs & 63), 0)
    upper = (runs & 64) > 0
    return pa.table({
        "node": nodes, "_runs": pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(kept.sum(axis=1))]), pa.int32()), pa.array(runs[kept])),
        "_bits": np.bitwise_or.reduce(np.where(upper, 0, bit), axis=1),
        "_bits_2": np.bitwise_or.reduce(np.where(upper, bit, 0), axis=1)})


def _near(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that may be similar, with all that are.

    Two similar sets share one of the first runs of both, as the others are too few. The bits in
    which two sets differ are at most as many as the runs in which they do."""
    size = F.size("_runs")
    begun = sets.select("node", size.alias("_size"), "_bits", "_bits_2", F.explode(F.slice(
        "_runs", F.lit(1), (size - F.ceil(size * threshold - 1e-9) + 1).cast("int"))).alias("_run"))
    a, b = begun.alias("a"), begun.alias("b")
    apart = F.bit_count(F.col("a._bits").bitwiseXOR(F.col("b._bits"))) + F.bit_count(
        F.col("a._bits_2").bitwiseXOR(F.col("b._bits_2")))
    both = F.col("a._size") + F.col("b._size")
    return a.join(b, (F.col("a._run") == F.col("b._run")) & (F.col("a.node") < F.col("b.node"))
                  & (apart <= both * ((1 - threshold) / (1 + threshold)) + 1e-9)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _links(near: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs of ``near`` whose sets have a Jaccard similarity of ``threshold``."""
    left = sets.select(F.col("node").alias("a"), F.col("_runs").alias("_left"))
    right = sets.select(F.col("node").alias("b"), F.col("_runs").alias("_right"))
    common = F.size(F.array_intersect("_left", "_right"))
    return near.join(left, "a").join(right, "b").where(
        common >= threshold * (F.size("_left") + F.size("_right") - common) - 1e-9).select("a", "b")


def repeated_passages(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The paragraphs of ``docs`` (``doc_id``, ``text``) that repeat in another document.

    One row for each: ``doc_id``, ``first_word``, ``n_words``; ``kept_doc_id`` and
    ``kept_first_word``, the class's first copy in order of ids (null ids first) and places;
    ``removed``, false for paragraphs of the document that keeps its copy. Paragraphs are linked at
    a Jaccard similarity of ``threshold`` of their five-word runs. Removing all ``removed`` stretches
    leaves every passage once. Texts of fewer than 20 words, empty and null ones have no paragraph.
    Rows of the same id are one document and do not repeat each other."""
    spark = docs.sparkSession
    path = scratch_path(spark, "passages")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        with finished_shuffles_deleted(spark):
            rows.write.parquet(f"{path}/{name}", compression="zstd")
        return spark.read.parquet(f"{path}/{name}")

    stored = store_batches(docs.select("doc_id", "text", F.lit(False).alias("held_out")), LETTERS_AND_DIGITS)
    counts = count_keys(stored, _keys)
    places = kept(with_counts(stored, counts, _shared(threshold), _PLACES, 1), "places")
    # Equal paragraphs are one node; one of them brings its runs.
    key = ["_key", "_key_2"]
    nodes = kept(places.groupBy(*key).agg(
        F.min(F.struct("doc_id", "first_word")).alias("_first"), F.max(F.struct("doc_id")).alias("_last"),
        F.min(F.struct("batch", "_at", "n_words")).alias("_chosen")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    chosen = nodes.select("_chosen.*", "node").groupBy("batch").applyInArrow(_listed, _LISTED)
    sets = kept(with_counts(stored, counts.unionByName(chosen), _sets, _SETS, 4), "sets")
    near = kept(_near(sets, threshold), "near")
    roots = components(kept(_links(near, sets, threshold), "links")).withColumnRenamed("root", "_root")
    classed = nodes.join(roots.hint("shuffle_hash"), "node", "left").withColumn("_class", F.coalesce("_root", "node"))
    classes = classed.groupBy("_class").agg(F.min("_first").alias("_kept"), F.max("_last").alias("_end"))
    classes = classes.where(~F.col("_kept.doc_id").eqNullSafe(F.col("_end.doc_id")))
    repeated = kept(classed.select(*key, "_class").join(classes.hint("shuffle_hash"), "_class").select(*key, "_kept"), "repeated")
    return places.join(repeated.hint("shuffle_hash"), key).select(
        "doc_id", "first_word", "n_words", F.col("_kept.doc_id").alias("kept_doc_id"),
        F.col("_kept.first_word").alias("kept_first_word"),
        (~F.col("doc_id").eqNullSafe(F.col("_kept.doc_id"))).alias("removed"))
