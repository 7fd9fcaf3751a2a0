"""Words of whole text columns as 64-bit hashes, found and hashed on the column's UTF-8 bytes.

A word is a longest run of word bytes. Both word classes below treat every byte from 0x80 on as
part of a word, so multi-byte characters are never cut. A word's hash is a polynomial over its
bytes modulo 2**64, read off a running sum, then mixed: equal words have equal hashes in every
task, and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
# Upper-case A-Z to lower case; all other bytes stay.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
AS_WRITTEN = _BYTES.astype(np.uint8)
# Everything but ASCII white space.
BLANK_SEPARATED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# ASCII letters and digits, and everything beyond ASCII.
LETTERS_AND_DIGITS = ((_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
                      | ((LOWER >= 0x61) & (LOWER <= 0x7A)))

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``length``."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, BLOCK_BYTES + 4096), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Words:
    """The words of some consecutive texts. ``bounds[i]:bounds[i + 1]`` are those of text ``i``;
    ``starts`` and ``ends`` are byte positions within ``data``, text ``i`` beginning at
    ``texts[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    texts: np.ndarray

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32, len(texts) + 1,
                            texts.offset * (8 if wide else 4)).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _scan(data: np.ndarray, texts: np.ndarray, word_bytes: np.ndarray, fold: np.ndarray):
    """Start, end and hash of the words in ``data``; a word also ends where a text begins."""
    inside = word_bytes[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = before[-1] = False
    before[1:-1] = inside[:-1]
    before[texts] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.empty(len(data) + 1, bool)
    after[-1] = False
    after[:-1] = inside
    after[texts] = False
    # the byte after a word is no word byte, or begins another text
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    sums = fold[data].astype(np.uint64)
    sums += np.uint64(1)
    sums *= _power_table(_BASE, len(data))
    np.cumsum(sums, out=sums)
    hashes = sums[ends - 1]
    hashes -= np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes *= _power_table(_BASE_INVERSE, len(data))[starts]
    return starts, ends, mix(hashes)


def split_words(texts: pa.Array, word_bytes: np.ndarray, fold: np.ndarray = LOWER) -> Words:
    """All words of ``texts``, hashed after ``fold`` (A-Z lower-cased). Null texts have none."""
    data, offsets = _bytes_of(texts)
    parts, begin = [], 0
    while begin < len(data):
        end = begin + BLOCK_BYTES
        while end < len(data):  # move on to a byte outside words, so that no word is cut
            gap = np.flatnonzero(~word_bytes[data[end:end + BLOCK_BYTES]])
            if len(gap):
                end += int(gap[0])
                break
            end += BLOCK_BYTES
        end = min(end, len(data))
        inner = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        starts, ends, hashes = _scan(data[begin:end], inner, word_bytes, fold)
        parts.append((starts + begin, ends + begin, hashes))
        begin = end
    if parts:
        starts, ends, hashes = (np.concatenate(p) for p in zip(*parts))
    else:
        starts = ends = np.zeros(0, np.int64)
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets[:-1])


def text_blocks(texts: pa.Array, block_bytes: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in runs of about ``block_bytes`` bytes (one text at least) with the position of
    their first, so that working arrays follow a block's size and not a batch's."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets = _bytes_of(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and their bounds by text. A text of
    fewer words, but not none, has one: the run of all its words."""
    counts = np.diff(words.bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    width = np.repeat(np.minimum(counts, size), made)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        within = width > k
        if within.all():
            out += words.hashes[first + k]
        else:
            out[within] += words.hashes[first[within] + k]
        out = mix(out)
    return out, bounds
