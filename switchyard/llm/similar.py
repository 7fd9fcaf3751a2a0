"""Joining texts whose sets of word n-grams have a high Jaccard similarity.

Signatures of MinHash values are kept as a forest of prefix tries. Two texts are compared if they
share a long enough prefix in any tree; prefixes are shortened, from a tree's full depth, until
texts at the threshold meet with the wanted recall. Texts that meet, directly or through others,
form candidate groups, in which every pair is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.llm.components import components
from switchyard.llm.frames import add_block_columns, text_key, without
from switchyard.llm.words import LETTERS_AND_DIGITS, mix, shingles, split_words
from switchyard.session import cut_lineage

TREES, DEPTH, RECALL = 24, 8, 0.9999
# Texts, and n-grams in them, that one comparison task holds of a side.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 2_000_000


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix at which texts of similarity ``threshold`` share one in some tree with
    probability ``recall``: shortened from ``depth`` as long as it is lower."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def _multipliers(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signature_prefixes(values: np.ndarray, bounds: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each text and tree one hash of the first ``length`` MinHash values of the tree; texts
    are ``values[bounds[i]:bounds[i + 1]]`` and none may be empty."""
    out = np.empty((len(bounds) - 1, trees), np.uint64)
    factors = _multipliers(trees * length)
    for tree in range(trees):
        prefix = np.full(len(bounds) - 1, tree + 1, np.uint64)
        for k in range(length):
            least = np.minimum.reduceat(values * factors[tree * length + k], bounds[:-1])
            prefix = mix(prefix * np.uint64(3) + least)
        out[:, tree] = prefix
    return out


def _sketch(docs: DataFrame, text: str, words: int, trees: int, length: int) -> DataFrame:
    """``docs`` with ``_prefixes``, a hash per tree (none for texts without words)."""

    def block(texts: pa.Array) -> list[pa.Array]:
        values, bounds = shingles(split_words(texts, LETTERS_AND_DIGITS), words)
        filled = np.diff(bounds) > 0
        made = signature_prefixes(values, np.append(bounds[:-1][filled], bounds[-1]), trees, length) \
            if filled.any() else np.zeros((0, trees), np.uint64)
        offsets = np.concatenate([[0], np.cumsum(filled * trees)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(made.ravel().view(np.int64)))]

    return add_block_columns(docs, text, [T.StructField("_prefixes", T.ArrayType(T.LongType()))], block)


def _with_shingles(texts: DataFrame, text: str, words: int) -> DataFrame:
    """``texts`` with their distinct n-grams as packed 64-bit hashes in place of the text."""

    def block(values: pa.Array) -> list[pa.Array]:
        found, bounds = shingles(split_words(values, LETTERS_AND_DIGITS), words)
        sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return [pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([len(x) for x in sets], pa.int64())]

    added = [T.StructField("_set", T.BinaryType()), T.StructField("_size", T.LongType())]
    return without(add_block_columns(texts, text, added, block), [text])


def _compare(left: list[np.ndarray], right: list[np.ndarray], threshold: float):
    """For each set of ``left`` the places in ``right`` of the sets it is similar to."""
    vocabulary, codes = np.unique(np.concatenate(right), return_inverse=True)
    sizes = np.array([len(x) for x in right])
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(vocabulary), bool)
    for one in left:
        at = np.searchsorted(vocabulary, one)
        at = at[np.take(vocabulary, at, mode="clip") == one]
        marked[at] = True
        common = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[at] = False
        yield np.flatnonzero(common >= threshold * (len(one) + sizes - common) - 1e-9)


_LINKS = "_key binary, _root binary, _links long"


def _verify(threshold: float):
    """Compare the two blocks of a group: counts of links, and links enough to connect them."""

    def run(key, rows):
        side = rows.column("_side").to_numpy()
        keys = rows.column("_key").to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("_set").to_pylist()]
        one_block = key[1].as_py() == key[2].as_py()
        left = np.flatnonzero(side == 0)
        right = left if one_block else np.flatnonzero(side == 1)
        links = np.zeros(len(keys), np.int64)
        label = np.arange(len(keys))
        if len(left) and len(right):
            for i, near in zip(left, _compare([sets[i] for i in left], [sets[i] for i in right], threshold)):
                near = right[near]
                near = near[near != i]
                links[i] += len(near)
                if not one_block:
                    links[near] += 1
                if len(near):
                    joined = np.unique(np.append(label[near], label[i]))
                    if len(joined) > 1:
                        label[np.isin(label, joined)] = joined[0]
        found = np.flatnonzero(links)
        return pa.table({"_key": pa.array([keys[i] for i in found], pa.binary()),
                         "_root": pa.array([keys[label[i]] for i in found], pa.binary()),
                         "_links": pa.array(links[found])})

    return run


def candidate_groups(prefixes: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the keys that share a prefix with others, directly or through others;
    ``prefixes`` has ``_key`` and ``_prefix``."""
    shared = (prefixes.groupBy("_prefix").agg(F.min("_key").alias("b"), F.max("_key").alias("_last"))
              .where("b <> _last").select("_prefix", "b"))
    return components(prefixes.join(shared, "_prefix").select(F.col("_key").alias("a"), "b").where("a <> b").distinct())


def compare_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets of each candidate group, block by block: ``members`` has ``_key``, its
    group's ``root``, the packed ``_set`` and its ``_size``. Each comparison of two blocks gives the
    keys it linked (``_key``), with the number of links and a key (``_root``) that connects them."""
    blocks = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("_size") / BLOCK_SHINGLES)).cast("int").alias("_blocks"))
    placed = members.join(blocks, "root").withColumn("_block", F.pmod(F.xxhash64("_key"), "_blocks").cast("int"))
    tasks = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")).select(
        "root", F.least("_block", "_other").alias("_i"), F.greatest("_block", "_other").alias("_j"),
        (F.col("_block") > F.col("_other")).cast("int").alias("_side"), "_key", "_set")
    return cut_lineage(tasks.groupBy("root", "_i", "_j").applyInArrow(_verify(threshold), _LINKS))


def similar_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5, text: str = "text",
                  doc_id: str = "doc_id", trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``text_key``, ``class_key``, ``class_id``, ``n_links``,
    ``n_copies``.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word runs is at least
    ``threshold``; texts with fewer words have one run, all their words. ``n_links`` counts the
    other texts a text is linked to, ``n_copies`` the rows with the very same text. ``class_key`` is
    the ``text_key`` of one text of the class, all that links and copies reach, and tells classes
    apart where ids are null or repeated. ``class_id`` is the least id among the class's rows. Texts without words have no links,
    but equal ones are copies; a null text counts as the empty one. Repeated rows are copies. If
    all ids of a class are null, so is its ``class_id``.

    Copies are one text from the start. A candidate group is compared block by block, each pair of
    blocks in a task of bounded size that reports counts, not pairs."""
    length = prefix_length(threshold, trees, recall=recall)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_body"), text_key(F.col(text)).alias("text_key"))
    sketched = cut_lineage(_sketch(named, "_body", words, trees, length).drop("_body"))
    texts = sketched.groupBy("text_key").agg(F.min("doc_id").alias("_least"), F.count("*").alias("n_copies"),
                                             F.first("_prefixes").alias("_prefixes"))
    texts = cut_lineage(texts)
    prefixes = texts.select(F.col("text_key").alias("_key"), F.explode("_prefixes").alias("_prefix"))
    groups = candidate_groups(prefixes)

    # One row of each candidate text brings its words.
    chosen = groups.join(texts.select("text_key", "_least"), groups["node"] == texts["text_key"]).select(
        F.col("node").alias("_key"), "root", "_least")
    members = (named.join(chosen, (named["text_key"] == chosen["_key"]) & named["doc_id"].eqNullSafe(chosen["_least"]))
               .select("_key", "root", "_body"))
    members = cut_lineage(_with_shingles(members, "_body", words).dropDuplicates(["_key"]))
    found = compare_groups(members, threshold)

    links = found.groupBy("_key").agg(F.sum("_links").alias("n_links"))
    roots = components(found.select(F.col("_key").alias("a"), F.col("_root").alias("b")))
    classed = (texts.drop("_prefixes").join(roots, texts["text_key"] == roots["node"], "left")
               .join(links, texts["text_key"] == links["_key"], "left")
               .select("text_key", "_least", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       F.coalesce("root", "text_key").alias("class_key")))
    least = classed.groupBy("class_key").agg(F.min("_least").alias("class_id"))
    return (sketched.select("doc_id", "text_key").join(classed.join(least, "class_key"), "text_key")
            .select("doc_id", "text_key", "class_key", "class_id", "n_links", "n_copies"))


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` less all but one of each class of :func:`similar_texts`: the row with
    the class's least id stays. Of rows equal in id and text one stays."""
    classes = similar_texts(docs, text=text, doc_id=doc_id, **options)
    first = (classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
             .groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("_first"))
             .select(F.col("_first.doc_id").alias("_id"), F.col("_first.text_key").alias("_first_key")))
    keyed = docs.withColumn("_text_key", text_key(docs[text]))
    kept = keyed.join(first, keyed[doc_id].eqNullSafe(first["_id"]) & (keyed["_text_key"] == first["_first_key"]), "left_semi")
    return kept.dropDuplicates([doc_id, "_text_key"]).drop("_text_key")
