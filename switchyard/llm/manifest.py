"""A Merkle manifest of a document table: one digest per row, joined pairwise into one root.

Rows are leaves in the order of their ids within a group (a language). No row is sorted to find its
place: the ids of a group form a bitmap of 64-bit words, each word knows how many rows lie before it
(a popcount directory of three levels), and a row's place is that number plus the bits below its own.
Places then key arrays of 1,024 slots. Each array is reduced to one node where it lies, and the nodes
are slots of the next, much smaller round of arrays. The subroots of the groups are reduced alike.

Rows without an id come first in their group. Rows that share an id (or have none) follow each other by
digest. Groups are ordered by their UTF-8 bytes, rows without a group first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from switchyard.session import cut_lineage

SLOTS = 1024
ALONE = "-"
NO_ID = -(1 << 60)  # below the word of any id
PROOF = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def field(value: Column) -> Column:
    """A value with its length in front, so that neighbours in a digest's input can't be mixed up."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*values: Column) -> Column:
    """SHA-256 of a row's values, as lower-case hex."""
    return F.sha2(F.concat(*[field(v) for v in values]).cast("binary"), 256)


def _before(part: list[str], order: str) -> Column:
    window = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(window), F.lit(0))


def with_places(leaves: DataFrame) -> DataFrame:
    """Add ``place``, a leaf's position among the leaves of its ``group``, and ``n``, their number.
    Needs ``group``, ``doc_id`` and ``leaf``."""
    rows = leaves.withColumn("word", F.coalesce(F.expr("shiftright(doc_id, 6)"), F.lit(NO_ID)))
    words = (rows.groupBy("group", "word")
             .agg(F.coalesce(F.expr("bit_or(shiftleft(1L, int(doc_id & 63)))"), F.lit(0)).alias("bits"),
                  F.count(F.lit(1)).alias("n"))
             .withColumn("page", F.expr("shiftright(word, 10)")).withColumn("chapter", F.expr("shiftright(page, 24)")))
    pages = words.groupBy("group", "chapter", "page").agg(F.sum("n").alias("n"))
    chapters = pages.groupBy("group", "chapter").agg(F.sum("n").alias("n"))
    chapters = chapters.select("group", "chapter", _before(["group"], "chapter").alias("chapter_start"),
                               F.sum("n").over(Window.partitionBy("group")).alias("total"))
    pages = pages.select("group", "chapter", "page", _before(["group", "chapter"], "page").alias("page_start"))
    words = words.select("group", "chapter", "page", "word", "bits", "n", _before(["group", "page"], "word").alias("start"))
    directory = words.join(pages, ["group", "chapter", "page"]).join(chapters, ["group", "chapter"]).select(
        "group", "word", "bits", (F.col("n") > F.bit_count("bits")).alias("shared"), F.col("total").alias("n"),
        (F.col("start") + F.col("page_start") + F.col("chapter_start")).alias("start"))
    found = rows.join(directory, ["group", "word"])
    below = F.expr("bit_count(bits & ~shiftleft(-1L, int(doc_id & 63)))")
    return found.where("not shared").withColumn("place", F.col("start") + below).unionByName(
        _places_of_shared(found.where("shared"))).drop("word", "bits", "shared", "start")


def _places_of_shared(found: DataFrame) -> DataFrame:
    """Places in words where rows share an id: counted by id and the digest's first digits, so that
    many rows of one id are spread over tasks."""
    found = found.withColumn("digits", F.substring("leaf", 1, 3))
    part = ["group", "word", "doc_id", "digits"]
    counts = found.groupBy(*part).agg(F.count(F.lit(1)).alias("k"))
    earlier = Window.partitionBy("group", "word").orderBy("doc_id", "digits").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.struct(*part).alias("at"), F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy(*part).orderBy("leaf")) - 1
    numbered = found.withColumn("number", number).withColumn("at", F.struct(*part))
    return numbered.join(counts, "at").withColumn("place", F.col("start") + F.col("before") + F.col("number")).drop(
        "at", "before", "number", "digits")


def _join(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def _levels(slots: list[dict], n: int, width: int) -> list[list[str]]:
    """A block's nodes level by level, from its slots up to its one node."""
    nodes = [""] * len(slots)
    for slot in slots:
        nodes[slot["slot"]] = slot["node"]
    levels = [nodes]
    # Beside other blocks, even a last block of few slots goes all the way up.
    for _ in range(width.bit_length() - 1 if n > width else (n - 1).bit_length()):
        levels.append(_join(levels[-1]))
    return levels


def _way_up(levels: list[list[str]], slot: int) -> list[str]:
    """What each level adds to a slot's node: ``L`` or ``R`` and the sibling, or nothing."""
    way = []
    for nodes in levels[:-1]:
        other = slot ^ 1
        way.append(ALONE if other >= len(nodes) else ("L" if other < slot else "R") + nodes[other])
        slot //= 2
    return way


def fold(node: str, way: list[str]) -> str:
    """The root that a node leads to by its way up."""
    for step in way:
        pair = node if step == ALONE else step[1:] + node if step[0] == "L" else node + step[1:]
        node = sha256(pair.encode()).hexdigest()
    return node


def _blocks(nodes: DataFrame, width: int, *also: str) -> DataFrame:
    """Nodes (``group``, ``n``, ``place``, ``node``) as arrays of slots, each with its own top node."""
    slot = F.struct(F.expr(f"int(place % {width})").alias("slot"), "node", *also)
    arrays = nodes.groupBy("group", "n", F.expr(f"place div {width}").alias("block")).agg(F.collect_list(slot).alias("slots"))

    def reduce(batches):
        for batch in batches:
            tops = [_levels(slots, n, width)[-1][0] for slots, n in
                    zip(batch.column("slots").to_pylist(), batch.column("n").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())], [*batch.schema.names, "top"])

    return arrays.mapInArrow(reduce, T.StructType([*arrays.schema.fields, T.StructField("top", T.StringType())]))


def _climb(blocks: DataFrame, most: int, width: int) -> DataFrame:
    """Add to each block its way ``up`` to the root of its group, and that ``root``. ``most`` is the
    largest group's number of nodes."""
    if most <= width:
        return blocks.withColumn("up", F.lit("")).withColumn("root", F.col("top"))
    nodes = blocks.select("group", F.expr(f"(n + {width - 1}) div {width}").alias("n"), F.col("block").alias("place"),
                          F.col("top").alias("node"))
    above = _climb(_blocks(nodes, width), math.ceil(most / width), width)

    def children(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                levels = _levels(row["slots"], row["n"], width)
                rows += [(row["group"], row["block"] * width + s, " ".join([*_way_up(levels, s), *row["up"].split()]),
                          row["root"]) for s in range(len(levels[0]))]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.string(), pa.int64(), pa.string(), pa.string()))], ["group", "block", "up", "root"])

    ways = above.mapInArrow(children, "group string, block long, up string, root string")
    return blocks.join(ways, ["group", "block"])


def prove(leaves: DataFrame, width: int = SLOTS) -> DataFrame:
    """The manifest of ``leaves`` and a check of every row against it.

    Needs ``doc_id`` (a whole number), ``lang`` (the group), ``leaf`` (:func:`digest` of the row as
    recorded) and ``shown`` (digest of the row as found now, null if it is the same). Returns, for each row,
    the group's ``subroot``, the ``root`` of all, a digest of the siblings on the way there
    (``proof_sha256``), the root that the row as found leads to (``folded_root``) and whether it is the
    recorded one (``verified``). Other columns are ignored; no rows give no rows. An array has ``width``
    slots, a power of two."""
    named = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), F.col("lang")))
    rows = leaves.select(named.alias("group"), F.col("doc_id").cast("long").alias("doc_id"), "leaf", "shown")
    placed = with_places(cut_lineage(rows)).withColumnRenamed("leaf", "node")
    blocks = cut_lineage(_blocks(placed, width, "doc_id", "shown"))
    most = blocks.agg(F.max("n")).first()[0] or 0
    blocks = _climb(blocks, most, width).withColumnRenamed("root", "subroot")
    # One row per group; their number is that of languages.
    groups = cut_lineage(blocks.where("block = 0").select("group", F.col("subroot").alias("node")))
    number = groups.count()
    tops = groups.select(F.lit("").alias("group"), F.lit(number).cast("long").alias("n"), "node", F.col("group").alias("of"),
                         (F.row_number().over(Window.orderBy("group")) - 1).cast("long").alias("place"))
    tops = _climb(_blocks(tops, width, "of"), number, width)

    def of_groups(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                levels = _levels(row["slots"], row["n"], width)
                rows += [(s["of"], " ".join([*_way_up(levels, s["slot"]), *row["up"].split()]), row["root"])
                         for s in row["slots"]]
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["group", "last", "root"])

    whole = blocks.join(tops.mapInArrow(of_groups, "group string, last string, root string"), "group")

    def proofs(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                levels = _levels(row["slots"], row["n"], width)
                above = [*row["up"].split(), *row["last"].split()]
                for s in row["slots"]:
                    way = _way_up(levels, s["slot"]) + above
                    siblings = "".join(step[1:] for step in way)
                    folded = fold(s["shown"] or s["node"], way)
                    rows.append((s["doc_id"], s["node"], row["subroot"], row["root"],
                                 sha256(siblings.encode()).hexdigest(), folded, folded == row["root"]))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), *[pa.string()] * 5, pa.bool_()))], list(PROOF))

    return whole.mapInArrow(proofs, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                    "folded_root string, verified boolean")


def prove_rows(rows: DataFrame, columns: Sequence[str], found: Mapping[str, str]) -> DataFrame:
    """The manifest of ``rows`` (``doc_id`` and ``lang`` among them) over ``columns``, checked against the
    values found now: ``found`` names, for some columns, the column that holds them."""
    now = [F.col(found.get(c, c)) for c in columns]
    changed = F.lit(False)
    for recorded, value in found.items():
        changed = changed | ~F.col(recorded).eqNullSafe(F.col(value))
    return prove(rows.select("doc_id", "lang", digest(*[F.col(c) for c in columns]).alias("leaf"),
                             F.when(changed, digest(*now)).alias("shown")))
