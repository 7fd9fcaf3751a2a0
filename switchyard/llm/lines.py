"""Removing runs of lines that repeat across a corpus.

The documents' lines are read as sequences of line ids. Their suffixes are ranked by prefix
doubling: suffixes sorted by their first ``n`` lines are sorted by the first ``2 n`` by pairing
each rank with that of the suffix ``n`` lines on. Suffixes that share their first lines with no
other leave after each round, so rounds shrink fast. Equal ranks at a depth are the intervals of
the suffix array whose common prefix is at least that long; sorting deeper than the shortest run
that counts would not change which lines such runs cover. The first place of an interval stays,
later ones are deleted; overlapping deletions add up to the maximal repeated runs.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.frames import without
from switchyard.session import cut_lineage

_DOC = ["_doc", "_text"]
_WITH_WORD = r"[^\x20\x09-\x0D]"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _written(text: str) -> Column:
    """The lines with a word, each with its place among all lines."""
    numbered = F.transform(_lines(text), lambda line, i: F.struct(line.alias("line"), i.alias("i")))
    return F.filter(numbered, lambda x: x["line"].rlike(_WITH_WORD))


def _shared(ranked: DataFrame) -> DataFrame:
    """The suffixes whose rank another one has too, with the first of them in corpus order."""
    place = F.struct(*_DOC, "_at")
    first = (ranked.groupBy("_rank").agg(F.min(place).alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    return ranked.join(first, "_rank")


def _doubled(shared: DataFrame, step: int) -> DataFrame:
    """Rank suffixes by the lines that ``shared`` ranks and those from ``step`` lines on."""
    further = shared.select(*_DOC, (F.col("_at") - step).alias("_at"), F.col("_rank").alias("_then"))
    same_doc = F.col("a._doc").eqNullSafe(F.col("b._doc")) & (F.col("a._text") == F.col("b._text"))
    pairs = (shared.alias("a").join(further.alias("b"), same_doc & (F.col("a._at") == F.col("b._at")))
             .select("a._doc", "a._text", "a._at", "_rank", "_then"))
    order = (pairs.groupBy("_rank", "_then").count().where("count > 1").orderBy("_rank", "_then")
             .select("_rank", "_then", F.monotonically_increasing_id().alias("_next")))
    return (pairs.join(cut_lineage(order), ["_rank", "_then"])
            .select(*_DOC, "_at", F.col("_next").alias("_rank")))


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2, long_line: int = 60,
                          text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with repeated line runs deleted from their texts, and ``n_lines_removed``.

    A run counts if it has ``min_lines`` lines or is one line of at least ``long_line``
    characters. Lines without a word are passed over when runs are compared. Of equal runs the
    one in the document of the least id stays (null ids come first; ties go by the text's hash,
    then by place), also within one document. Rows equal in id and text are one document stored
    twice and are cleaned alike. Null and empty texts stay as they are, and a document may lose
    all its lines; its text is then empty."""
    seen = docs.select(F.col(doc_id).alias("_doc"), F.xxhash64(text).alias("_text"), F.transform(
        _written(text), lambda x: F.struct(F.xxhash64(x["line"]).alias("id"),
                                           (F.length(x["line"]) >= long_line).alias("long"))).alias("_ids"))
    ranked = seen.select(*_DOC, F.posexplode("_ids").alias("_at", "_line")).select(
        *_DOC, "_at", F.col("_line.id").alias("_rank"), F.col("_line.long").alias("_long")).distinct()
    shared = cut_lineage(_shared(ranked))
    later = F.col("_first") != F.struct(*_DOC, "_at")
    gone = shared.where(later & (F.col("_long") | F.lit(min_lines <= 1))).select(*_DOC, "_at")
    depth = 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        shared = _shared(_doubled(shared, step))
        depth += step
    if depth > 1:
        runs = shared.where(later).select(*_DOC, F.explode(F.sequence("_at", F.col("_at") + (depth - 1))).alias("_at"))
        gone = gone.unionByName(runs)
    gone = gone.groupBy(*_DOC).agg(F.collect_set("_at").alias("_gone"))

    out = without(docs, ["n_lines_removed", "_gone", *_DOC])
    same_doc = out[doc_id].eqNullSafe(gone["_doc"]) & (F.xxhash64(out[text]) == gone["_text"])
    out = out.join(gone, same_doc, "left")
    places = F.transform(F.array(_written(text)), lambda w: F.transform("_gone", lambda at: w[at]["i"]))[0]
    rest = F.transform(F.array(_lines(text)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places), lambda i: lines[i]), "\n"))[0]
    return out.select(
        *[F.when(F.col("_gone").isNull(), F.col(f"`{c}`")).otherwise(rest).alias(c) if c == text else F.col(f"`{c}`")
          for c in docs.columns if c != "n_lines_removed"],
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_lines_removed"))
