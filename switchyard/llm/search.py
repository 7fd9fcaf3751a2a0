"""Ranked search for the documents that score highest for each query, over an index in blocks.

:func:`build_index` stores one row per block of documents: its terms, and for each term the documents
that hold it with their counts. :func:`search` sets every block against the queries, also in blocks, and
keeps each query's best documents so far. It skips by upper bounds, as MaxScore does: terms whose bounds
together stay below the last of the best so far can't bring in a document alone, so only documents with one
of the other terms are scored. A bound is tighter for pairs than for single terms: where several queries
share a pair of common terms, its intersection list is made once per block and gives the highest joint score
of any document, which is mostly lower than the sum of both terms' maxima.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from switchyard.llm.words import LETTERS_AND_DIGITS, split_words, text_blocks
from switchyard.session import cut_lineage, small_arrow_batches

BLOCK_BYTES = 1 << 22
FILE_BLOCKS = 8  # Parquet's writer and reader hold up to a whole file's blocks in memory
QUERY_TERMS = 100_000  # terms of the queries in one block
INDEX = {"ids": "long", "lengths": "long", "terms": "long", "sizes": "long", "members": "int", "counts": "int"}
NO_ID = np.iinfo(np.int64).min


def _one_list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values).cast(kind))


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Words of each text, and for every (term, text) in this order the text and the count."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    hashes = words.hashes.view(np.int64)
    order = np.argsort(hashes, kind="stable")
    terms, members = hashes[order], words.owners()[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (members[1:] != members[:-1])
    first = np.flatnonzero(new)
    return np.diff(words.bounds), terms[first], members[first], np.diff(np.append(first, len(terms)))


def build_index(docs: DataFrame, path: str) -> None:
    """Store the index of ``docs`` (``doc_id``, ``text``) in the new folder ``path``."""

    def run(batches):
        for batch in batches:
            for first, texts in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids = batch.column("doc_id").slice(first, len(texts)).cast(pa.int64())
                lengths, terms, members, counts = _term_counts(texts)
                starts = np.flatnonzero(np.diff(terms, prepend=terms[:1] - 1)) if len(terms) else np.zeros(0, np.int64)
                columns = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                           _one_list(lengths, pa.int64()), _one_list(terms[starts], pa.int64()),
                           _one_list(np.diff(np.append(starts, len(terms))), pa.int64()),
                           _one_list(members, pa.int32()), _one_list(counts, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, list(INDEX))

    layout = ", ".join(f"{name} array<{kind}>" for name, kind in INDEX.items())
    docs.select("doc_id", "text").mapInArrow(run, layout).write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(path)


def _query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each item."""

    def run(batches):
        for batch in batches:
            words = split_words(batch.column("text"), LETTERS_AND_DIGITS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(words.owners())), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    rows = queries.select("item_id", "text")
    return rows.mapInArrow(run, T.StructType([rows.schema["item_id"], T.StructField("term", T.LongType())])).distinct()


class _Block:
    """The scores that the queries' terms give to the documents of one block."""

    def __init__(self, row: dict, weights: dict[int, int], n_docs: int, n_words: int):
        lengths = row["lengths"]
        norm = 20 * (50 + (50 * lengths * n_docs) // n_words)
        ends = np.cumsum(row["sizes"])
        wanted = np.fromiter(weights, np.int64, len(weights))
        at = np.searchsorted(row["terms"], wanted)
        at[at == len(row["terms"])] = 0
        self.members, self.scores, self.most = {}, {}, {}
        for term, k in zip(wanted.tolist(), at.tolist()):
            if len(ends) and row["terms"][k] == term:
                part = slice(ends[k] - row["sizes"][k], ends[k])
                members, counts = row["members"][part], row["counts"][part].astype(np.int64)
                scores = weights[term] * ((1_000_000_000 * counts) // (1000 * counts + norm[members]))
                self.members[term], self.scores[term], self.most[term] = members, scores, int(scores.max())
        self.size = len(lengths)
        self.pairs = {}

    def join_pairs(self, pairs: list[tuple[int, int]]) -> None:
        """Note the highest joint score of each pair of terms."""
        for pair in pairs:
            a, b = pair
            if a in self.most and b in self.most:
                _, i, j = np.intersect1d(self.members[a], self.members[b], assume_unique=True, return_indices=True)
                joint = int((self.scores[a][i] + self.scores[b][j]).max()) if len(i) else 0
                self.pairs[pair] = max(joint, self.most[a], self.most[b])

    def skippable(self, terms: list[int], least: int) -> tuple[int, int]:
        """How many of ``terms``, from the first, can't reach ``least`` together, and their bound."""
        # bounds[k] is the lowest proven bound of the first k terms, each last one alone or with the one before
        bounds = [0]
        for k, term in enumerate(terms):
            bound = bounds[k] + self.most[term]
            pair = self.pairs.get((terms[k - 1], term)) if k else None
            if pair is not None:
                bound = min(bound, bounds[k - 1] + pair)
            if bound >= least:
                break
            bounds.append(bound)
        return len(bounds) - 1, bounds[-1]

    def best(self, terms: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores. ``terms`` go from the most common."""
        terms = [t for t in terms if t in self.most]
        skipped, bound = self.skippable(terms, least)
        if skipped == len(terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        needed = terms[skipped:]
        # doubles hold these sums exactly: a term gives less than 10**11
        sums = np.bincount(np.concatenate([self.members[t] for t in needed]),
                           np.concatenate([self.scores[t] for t in needed]), self.size).astype(np.int64)
        found = np.flatnonzero((sums > 0) & (sums + bound >= least))
        sums = sums[found]
        for term in terms[:skipped]:
            at = np.searchsorted(self.members[term], found)
            at[at == len(self.members[term])] = 0
            sums += np.where(self.members[term][at] == found, self.scores[term][at], 0)
        kept = sums >= max(least, 1)
        return found[kept], sums[kept]


def _shared_pairs(queries: list[list[int]]) -> list[tuple[int, int]]:
    """Neighbouring terms that several queries have."""
    counts = Counter(pair for terms in queries for pair in zip(terms, terms[1:]))
    return [pair for pair, n in counts.items() if n > 1]


def _rank(batches: Iterator[pa.RecordBatch], k: int, n_docs: int, n_words: int) -> Iterator[tuple]:
    """The best documents of each query among all blocks of a task."""
    best: dict = {}
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i].values for name in INDEX}
            ids = row.pop("ids").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            row = {name: values.to_numpy(zero_copy_only=False) for name, values in row.items()}
            queries = batch.column("queries")[i].as_py()
            weights = {t["term"]: t["weight"] for q in queries for t in q["terms"]}
            terms = [sorted((t["term"] for t in q["terms"]), key=lambda t: (weights[t], t)) for q in queries]
            block = _Block(row, weights, n_docs, n_words)
            block.join_pairs(_shared_pairs(terms))
            for query, held in zip(queries, terms):
                old_ids, old_scores = best.get(query["item_id"], (np.zeros(0, np.int64),) * 2)
                found, scores = block.best(held, int(old_scores[-1]) if len(old_scores) == k else 0)
                if len(found):
                    both, scores = np.append(old_ids, ids[found]), np.append(old_scores, scores)
                    order = np.lexsort((both, -scores))[:k]
                    best[query["item_id"]] = both[order], scores[order]
    for item, (found, scores) in best.items():
        yield item, found, scores


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of each item of ``queries`` (``item_id``, ``text``) in the index ``path``:
    ``item_id, rank, doc_id, score``, equal scores by ascending id.

    Texts of one item id make one query. Null and empty texts find nothing and are never found. A repeated
    document is ranked as often as it is stored. No documents or no queries give no rows."""
    index = spark.read.parquet(path)
    size = index.select(F.expr("size(filter(lengths, n -> n > 0))").alias("docs"),
                        F.expr("aggregate(lengths, 0L, (a, n) -> a + n)").alias("words")).agg(F.sum("docs"), F.sum("words")).first()
    n_docs, n_words = size[0] or 0, size[1] or 0
    wanted = _query_terms(queries)
    held = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).select("t.terms", "t.sizes")
    known = (held.join(wanted.select(F.col("term").alias("terms")).distinct(), "terms").groupBy(F.col("terms").alias("term"))
             .agg(F.sum("sizes").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = wanted.join(known.select("term", weight.alias("weight")), "term")
    parts = 1 + wanted.count() // QUERY_TERMS
    blocks = (weighted.groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
              .groupBy(F.expr(f"pmod(xxhash64(item_id), {parts})"))
              .agg(F.collect_list(F.struct("item_id", "terms")).alias("queries")).select("queries"))
    item = queries.schema["item_id"]
    output = T.StructType([item, T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])

    def run(batches):
        kind = to_arrow_type(item.dataType)
        for name, found, scores in _rank(batches, k, n_docs, n_words):
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), kind), pa.array(found, mask=found == NO_ID),
                                              pa.array(scores)], output.names)

    ranked = index.crossJoin(blocks).mapInArrow(run, output)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    with small_arrow_batches(spark):
        return cut_lineage(ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "item_id", "rank", "doc_id", "score"))
