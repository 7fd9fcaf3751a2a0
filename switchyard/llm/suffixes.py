"""Removal of byte strings that a document with a smaller id holds too, by merged suffix orders.

Every string of ``WIDTH`` bytes has an anchor: of the 16-byte pieces in it, the one whose hash is lowest.
Equal strings have equal anchors, and neighbouring strings mostly share theirs, so a document falls into
segments of one anchor each. Segments whose anchor occurs in one document only repeat nothing and go no
further. The others are grouped by anchor. There the Burrows-Wheeler transforms of shards of segments
are merged: a common order of all suffixes starts as one shard after the other and is refined by the
symbols that stand before each suffix, until strings equal in ``WIDTH`` bytes lie side by side. The
suffixes themselves are sorted once, within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchyard.llm.words import text_blocks
from switchyard.session import finished_shuffles_deleted, scratch_path

WIDTH = 50
PIECE = 16
SYMBOL = 5  # bytes by which one refinement lengthens the common order; divides WIDTH
SHARD_BYTES = 1 << 17
GROUP_BYTES = 1 << 19  # the arrays for so many bytes fit a processor's cache
BLOCK_BYTES = 1 << 20
NO_ID = -(1 << 63)


def _words_at(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{order}u8", padded.tobytes(), strides=(1,)).astype(np.uint64)


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, anchor, start and end of the segments of the texts that ``bounds`` cut out of ``data``."""
    if len(data) < WIDTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    eight = _words_at(data)
    least = eight[:len(data) - PIECE + 1] * np.uint64(0x9E3779B97F4A7C15)
    least += eight[8:len(data) - PIECE + 9] * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(29)
    covered, pieces = 1, WIDTH - PIECE + 1
    while covered < pieces:
        step = min(covered, pieces - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = owner[:len(least)] == owner[WIDTH - 1:]
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    starts = np.flatnonzero(new)
    return owner[starts], least[starts].view(np.int64), starts, np.flatnonzero(last) + WIDTH


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _anchors_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's anchors: one row for an anchor of one document; for an anchor of several, which
    need no other batch to tell, a row each and one row without a document for the other batches."""
    for batch in batches:
        parts = []
        for first, texts in text_blocks(batch.column("text"), BLOCK_BYTES):
            owner, anchor, _, _ = segments(*_text_bytes(texts))
            parts.append((owner + first, anchor))
        owner, anchor = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2
        order = np.lexsort((owner, anchor))
        owner, anchor = owner[order], anchor[order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        owner, anchor = owner[new], anchor[new]
        first = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1))
        counts = np.diff(np.append(first, len(anchor)))
        known = np.repeat(counts > 1, counts)
        shared = anchor[first[counts > 1]]
        at = np.append(batch.column("at").to_numpy()[owner], np.zeros(len(shared), np.int64))
        # a document's rows together: its id then takes little room in the shuffle
        order = np.append(np.argsort(owner, kind="stable"), np.arange(len(anchor), len(at)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(anchor, shared)[order]), pa.array(at[order], mask=np.arange(len(at)) >= len(anchor)),
             pa.array(np.append(known, np.zeros(len(shared), bool))[order])], ["anchor", "at", "known"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of texts whose anchor is among the repeated ones."""
    for batch in batches:
        for first, texts in text_blocks(batch.column("text"), BLOCK_BYTES):
            rows = batch.slice(first, len(texts))
            data, bounds = _text_bytes(texts)
            owner, anchor, starts, ends = segments(data, bounds)
            repeated = np.isin(anchor, rows.column("anchors").flatten().to_numpy())
            owner, anchor, starts, ends = (v[repeated] for v in (owner, anchor, starts, ends))
            raw = data.tobytes()
            owners = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                 rows.column("at").take(owners), rows.column("text_key").take(owners), pa.array(starts - bounds[owner])],
                ["anchor", "segment", "at", "text_key", "start"])


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions by their next 64 bytes; ``left`` is the number of bytes up to the segment's end."""
    short = np.minimum(left, 8).astype(np.uint64)
    first = _words_at(data, ">")
    blank = np.minimum((np.uint64(8) - short) * np.uint64(8), 63)
    rank = _ranks(np.where(short > 0, first >> blank << blank, np.uint64(0)))
    for step in (8, 16, 32):
        then = np.zeros(len(data), np.int64)
        then[:-step] = np.where(left[:-step] > step, rank[step:] + 1, 0)
        then += rank * (len(data) + 2)
        if step < 32:
            rank = _ranks(then)
    return np.argsort(then)


def _stable_order(codes: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2**32, by two passes over 16 bits."""
    order = np.argsort((codes & 0xFFFF).astype(np.uint16), kind="stable")
    if len(codes) and codes.max() > 0xFFFF:
        order = order[np.argsort((codes[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def merged_order(parts: list[bytes], repeated: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all strings of ``WIDTH`` bytes inside one part, equal ones side by side, and for
    each whether it differs from the one before. Positions count one more byte after each part. With
    ``repeated``, strings that occur once are left out, each as soon as it is the only one of its kind."""
    data = np.frombuffer(b"\0".join([*parts, b""]), np.uint8)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(lengths)
    begin, left = np.repeat(ends - lengths, lengths), np.repeat(ends, lengths) - 1 - np.arange(len(data))
    # each shard's suffixes in order: the rows of its transform
    cuts = ends[np.flatnonzero(np.diff(ends // SHARD_BYTES, prepend=0))]
    cuts = np.unique(np.concatenate([[0], cuts, [len(data)]]))
    rows = np.concatenate([a + _suffix_order(data[a:b], left[a:b]) for a, b in zip(cuts, cuts[1:])])
    kind = np.int32 if len(data) < 1 << 31 else np.int64
    row_of = np.empty(len(data), kind)
    row_of[rows] = np.arange(len(data), dtype=kind)
    # the transform: the symbol before each row's suffix, and the row of the suffix that begins with it
    has_symbol = (rows - SYMBOL) >= begin[rows]
    previous = np.maximum(rows - SYMBOL, 0)
    symbols = _ranks(_words_at(data, ">")[previous] >> np.uint64(8 * (8 - SYMBOL))).astype(kind)
    previous = row_of[previous]
    merged, differs = np.arange(len(data), dtype=kind), np.zeros(len(data), bool)
    for _ in range(WIDTH // SYMBOL):
        group = np.cumsum(differs, dtype=kind)
        kept = has_symbol[merged]
        merged, group = merged[kept], group[kept]
        codes = symbols[merged]
        order = _stable_order(codes)
        codes, group = codes[order], group[order]
        merged = previous[merged[order]]
        differs = np.ones(len(merged) + 1, bool)
        differs[1:-1] = (codes[1:] != codes[:-1]) | (group[1:] != group[:-1])
        several = ~(differs[:-1] & differs[1:]) if repeated else slice(None)
        merged, differs = merged[several], differs[:-1][several]
    return rows[merged], differs


def held_before(parts: list[bytes], at: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each part, the byte ranges covered by strings that a part of a smaller ``at`` holds too."""
    if not parts:
        return []
    starts, differs = merged_order(parts, repeated=True)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    owner = np.repeat(np.arange(len(parts)), lengths)[starts]
    first = np.flatnonzero(differs)
    least = np.minimum.reduceat(at[owner], first) if len(first) else at[:0]
    late = np.sort(starts[np.repeat(least, np.diff(np.append(first, len(starts)))) < at[owner]])
    found: list[list[tuple[int, int]]] = [[] for _ in parts]
    if len(late):
        begins = np.cumsum(lengths) - lengths
        owner = np.searchsorted(begins, late, "right") - 1
        new = np.append(True, (np.diff(late) > 1) | (np.diff(owner) > 0))
        last = np.append(new[1:], True)
        for k, a, b in zip(owner[new].tolist(), late[new].tolist(), late[last].tolist()):
            found[k].append((a - int(begins[k]), b - int(begins[k]) + WIDTH))
    return found


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of each distinct segment that an earlier document holds. Rows come sorted by anchor; a
    group ends with an anchor."""
    held: list[dict] = []
    size = 0

    def flush():
        _, at, times = np.unique([r["anchor"] for r in held], return_inverse=True, return_counts=True)
        # equal strings have equal anchors, so the only segment of an anchor has none to be merged with
        several = np.flatnonzero(times[at] > 1).tolist()
        found: list[list[tuple[int, int]]] = [[] for _ in held]
        for k, spans in zip(several, held_before([held[k]["segment"] for k in several],
                                                 np.array([held[k]["first"] for k in several], np.int64))):
            found[k] = spans
        return pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in held], pa.int64()) for n in ("anchor", "name", "first", "times")]
            + [pa.array([[{"a": a, "b": b} for a, b in spans] for spans in found], pa.list_(pa.struct(
                [("a", pa.int64()), ("b", pa.int64())])))], ["anchor", "name", "first", "times", "spans"])

    for batch in batches:
        for row in batch.to_pylist():
            if size >= GROUP_BYTES and row["anchor"] != held[-1]["anchor"]:
                yield flush()
                held, size = [], 0
            held.append(row)
            size += len(row["segment"])
    if held:
        yield flush()


def _without(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_blocks(batch.column("text")):
            rows = batch.slice(first, len(texts))
            kept, spans = [], []
            for text, ranges in zip(texts.fill_null("").cast(pa.large_binary()).to_pylist(), rows.column("ranges").to_pylist()):
                merged: list[list[int]] = []
                for a, b in sorted((r["a"], r["b"]) for r in ranges or ()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                edges = [0, *(e for span in merged for e in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in merged])
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(spans, kinds), pa.array(kept, pa.binary())], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) less every byte covered by a string of ``WIDTH`` bytes that also
    starts in a document with a smaller id: ``doc_id``, the removed byte ranges ``spans`` and the
    remaining bytes ``kept``, which may end within a character.

    Strings are compared as the texts came, so what is removed still counts for others. A null text is
    empty. Documents without an id come before all others; documents that share an id (or have none)
    remove nothing from each other. Other columns are ignored."""
    spark = docs.sparkSession
    path = scratch_path(spark, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` as a table; the shuffles behind them are gone before the next step begins."""
        with finished_shuffles_deleted(spark):
            rows.write.parquet(f"{path}/{name}", compression="zstd")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("at"), "text")
    seen = texts.select("at", "text").mapInArrow(_anchors_seen, "anchor long, at long, known boolean")
    # What a batch knows is dealt by document, the rest by anchor.
    one_anchor = Window.partitionBy(F.when(F.col("known"), F.col("at")).otherwise(F.col("anchor")), "anchor")
    repeated = (seen.withColumn("times", F.count(F.lit(1)).over(one_anchor))
                .where(F.col("at").isNotNull() & (F.col("known") | (F.col("times") > 1)))
                .groupBy("at").agg(F.collect_list("anchor").alias("anchors")))
    repeated = stored(repeated, "anchors")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    cut = stored(keyed.select("at", "text_key", "text").join(repeated, "at").mapInArrow(
        _cut, "anchor long, segment binary, at long, text_key long, start long"), "segments")
    distinct = stored(cut.groupBy("anchor", "segment").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("times")),
                      "distinct")
    merged = stored(
        distinct.withColumn("name", F.xxhash64("segment")).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_merge_groups, "anchor long, name long, first long, times long, spans array<struct<a: long, b: long>>")
        .where((F.size("spans") > 0) | (F.col("times") > 1)).drop("times"), "merged")
    places = cut.select("anchor", F.xxhash64("segment").alias("name"), "at", "text_key", "start",
                        F.octet_length("segment").cast("long").alias("length"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("length").alias("b")))
    # A later document repeats the whole segment; its first one only what other segments hold.
    ranges = (places.join(merged, ["anchor", "name"])
              .select("at", "text_key", "start", F.explode(F.when(F.col("at") > F.col("first"), whole)
                                                            .otherwise(F.col("spans"))).alias("s"))
              .groupBy("at", "text_key").agg(F.collect_list(F.struct(
                  (F.col("start") + F.col("s.a")).alias("a"), (F.col("start") + F.col("s.b")).alias("b"))).alias("ranges")))
    ranges = stored(ranges, "ranges")
    names = ["doc_id", "spans", "kept"]
    return keyed.join(ranges, ["at", "text_key"], "left").select("doc_id", "text", "ranges").mapInArrow(
        lambda batches: _without(batches, names), "doc_id long, spans array<struct<start: long, end: long>>, kept binary")
