"""Encoding texts with a stored byte-pair vocabulary, and decoding them again.

A piece of text is encoded without replaying its merges. A walk down the trie of all tokens finds the
longest token at every position; tokens are laid down left to right, each only if the pair it forms
with its left neighbour is *compatible*, that is if merging would leave the boundary between them
alone. Where no token fits, the encoder steps back and tries the next shorter one; positions
from which no encoding leads on are remembered, so the work stays linear in the piece's length.
All distinct pieces of a block take these steps side by side, as arrays. Decoding copies the tokens'
spellings out of one string by a table of offsets.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from switchyard.llm.frames import add_block_columns
from switchyard.llm.words import AS_WRITTEN, BLANK_SEPARATED, split_words

# Pairs of tokens whose compatibility a Python process remembers; a power of two.
KNOWN_PAIRS = 1 << 19
# Positions from which the trie is walked at once: their arrays fit a processor's cache.
WALKS = 1 << 16
# Text, in bytes, that is encoded at once: each of its distinct words once.
ENCODED_BYTES = 2 << 20
# Token ids, in bytes, that are decoded at once; their text is about as long and needs far larger arrays.
DECODED_BYTES = 1 << 19
# Longer pieces are encoded one by one: the others would be done long before them.
LONG_PIECE = 256
# No piece holds white space, so it can mark a piece's end, a special token's begin and a word's end.
_END, _SPECIAL, _WORD_END = "\n", "\t", " "
_MARKS = {_END, _SPECIAL, _WORD_END}
_IN_PIECES = np.arange(256) != ord(_END)


def _byte_spelling() -> list[str]:
    """The character that spells each byte in a byte-level vocabulary: itself if it is printable,
    else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    spelled = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
    return [spelled[b] for b in range(256)]


class Vocabulary:
    """A byte-level BPE vocabulary with an end-of-word suffix, read from its JSON description."""

    def __init__(self, description: str):
        stored = json.loads(description)
        model = stored["model"]
        suffix = model["end_of_word_suffix"]
        ids = {(t.removesuffix(suffix) + _END if t.endswith(suffix) and t != suffix else t): i
               for t, i in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self._pieces = regex.compile(
            _WORD_END + "|" + stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(special, key=len, reverse=True)) + ")")

        # Each merge makes one token: its rank, and the two tokens it joins.
        self.merged: dict[tuple[int, int], int] = {}
        self.rank, self.parts = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            right = right.removesuffix(suffix) + _END if right.endswith(suffix) else right
            made = ids[left + right]
            a, b = ids[left], ids[right]
            self.merged[a, b] = rank
            self.rank[made], self.parts[made] = rank, (a, b)

        # tokens of the bytes that serve as marks here are never needed
        byte_of = {c: b for b, c in enumerate(_byte_spelling()) if chr(b) not in _MARKS} | {_END: ord(_END)}
        spelled = [(bytes([byte_of[c] for c in t]), i) for t, i in ids.items() if all(c in byte_of for c in t)]
        spelled += [((_SPECIAL + t + _END).encode(), i) for t, i in special.items()]
        self._build_trie(spelled)
        self._pairs = np.full(KNOWN_PAIRS, -1, np.int64)
        self._answers = np.zeros(KNOWN_PAIRS, bool)

    def _build_trie(self, spelled: list[tuple[bytes, int]]) -> None:
        """The trie's edges, sorted by node and byte; each token's length and ``shorter``, the longest
        token that is a proper prefix of it. -1 stands for no token."""
        size = max(i for _, i in spelled) + 2  # one more: what -1 finds
        self.length, self.shorter = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        edges: dict[int, int] = {}
        token_of = [-1]
        for token, i in sorted(spelled, key=lambda x: len(x[0])):
            node, prefix = 0, -1
            for byte in token:
                if token_of[node] >= 0:
                    prefix = token_of[node]
                edge = node << 8 | byte
                node = edges.get(edge, 0)
                if not node:
                    node = edges[edge] = len(token_of)
                    token_of.append(-1)
            token_of[node] = i
            self.length[i], self.shorter[i] = len(token), prefix
        self._edges = np.fromiter(edges, np.int64, len(edges))
        order = np.argsort(self._edges)
        self._edges = self._edges[order]
        self._nodes = np.fromiter(edges.values(), np.int64, len(edges))[order]
        self._token_of = np.array(token_of, np.int32)

    def _edge(self, token: int, side: int):
        """The tokens that touch one edge of ``token`` while its merges are made, largest first:
        each with the rank that forms it and the rank that absorbs it."""
        absorbed = len(self.merged)
        while True:
            formed = self.rank.get(token, -1)
            yield token, formed, absorbed
            if token not in self.parts:
                return
            token, absorbed = self.parts[token][side], formed

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the letters of both tokens together gives these two tokens again.

        It does unless a token at the right edge of ``left`` and one at the left edge of
        ``right``, present at the same time, would merge before either is absorbed. Among equal
        merges the leftmost comes first."""
        return not any(
            (rank := self.merged.get((a, b))) is not None and rank < a_gone and rank <= b_gone
            and a_made < b_gone and b_made < a_gone
            for a, a_made, a_gone in self._edge(left, 1)
            for b, b_made, b_gone in self._edge(right, 0))

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`compatible` for arrays of tokens; anything may follow -1, a piece's begin."""
        pairs = left.astype(np.int64) << 32 | right
        slots = (pairs * 0x9E3779B97F4A7C1 >> 24) & (KNOWN_PAIRS - 1)
        out = self._answers[slots]
        new = np.flatnonzero((self._pairs[slots] != pairs) & (left >= 0))
        if len(new):
            asked, which = np.unique(pairs[new], return_inverse=True)
            found = np.fromiter((self.compatible(p >> 32, p & 0xFFFFFFFF) for p in asked.tolist()), bool, len(asked))
            out[new] = found[which]
            # of pairs that share a slot one is remembered
            _, first = np.unique(slots[new], return_index=True)
            self._pairs[slots[new][first]], self._answers[slots[new][first]] = pairs[new][first], out[new][first]
        return out | (left < 0)

    def _longest(self, data: np.ndarray) -> np.ndarray:
        """The longest token at every position."""
        longest = np.full(len(data), -1, np.int32)
        for begin in range(0, len(data), WALKS):
            self._walk(data, np.arange(begin, min(begin + WALKS, len(data))), longest)
        return longest

    def _walk(self, data: np.ndarray, at: np.ndarray, longest: np.ndarray) -> None:
        node, depth = np.zeros(len(at), np.int64), 0
        while len(at):
            edge = node << 8 | data[at + depth]
            place = np.minimum(np.searchsorted(self._edges, edge), len(self._edges) - 1)
            leads_on = self._edges[place] == edge
            at, node = at[leads_on], self._nodes[place[leads_on]]
            token = self._token_of[node]
            longest[at[token >= 0]] = token[token >= 0]
            depth += 1
            inside = at + depth < len(data)
            at, node = at[inside], node[inside]

    def _encode_long(self, longest: list[int]) -> np.ndarray:
        """The token that begins at each position of one piece, or -1."""
        out, begun, dead = [-1] * len(longest), [], bytearray(len(longest) + 1)
        at, token, last = 0, longest[0], -1
        while at < len(longest):
            while token >= 0:
                end = at + int(self.length[token])
                if not dead[end] and (last < 0 or self.compatible(last, token)):
                    break
                token = int(self.shorter[token])
            if token < 0:  # nothing leads on from here: take back the token before
                dead[at] = 1
                at = begun.pop()
                token, out[at] = int(self.shorter[out[at]]), -1
                last = out[begun[-1]] if begun else -1
            else:
                begun.append(at)
                out[at] = last = token
                at = end
                token = longest[at] if at < len(longest) else -1
        return np.array(out, np.int32)

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The token that begins at each position of ``data``, or -1, for the pieces that lie from
        ``starts`` to ``ends``, their end marks included."""
        longest = self._longest(data)
        out = np.full(len(data) + 1, -1, np.int32)
        before = np.full(len(data) + 1, -1, np.int32)  # where the token that ends at a position begins
        dead = np.zeros(len(data) + 1, bool)
        long = ends - starts > LONG_PIECE
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            out[a:b] = self._encode_long(longest[a:b].tolist())
        at, stop = starts[~long], ends[~long]
        token, last = longest[at], np.full(len(at), -1, np.int32)
        while len(at):
            end = at + self.length[token]
            fits = (token >= 0) & ~dead[end]
            fits[fits] = self._all_compatible(last[fits], token[fits])
            back = np.flatnonzero(token < 0)  # nothing leads on from here: take back the token before
            on = np.flatnonzero(fits)
            token_on = token[on]
            out[at[on]] = token_on
            inner = on[end[on] < stop[on]]
            before[end[inner]] = at[inner]
            token = self.shorter[token]
            if len(back):
                dead[at[back]] = True
                begun = before[at[back]]
                token[back] = self.shorter[out[begun]]
                out[begun] = -1
                at[back], last[back] = begun, out[before[begun]]
            at[on], last[on] = end[on], token_on
            token[inner] = longest[at[inner]]
            going = at < stop
            at, stop, token, last = at[going], stop[going], token[going], last[going]
        return out[:-1]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of runs of bytes without ASCII white space, and the bounds of each run's."""
        text = b" ".join([*words, b""]).decode("utf-8", "replace")
        pieces: list[str] = []
        for k, part in enumerate(self._special.split(text)):
            if k % 2:
                pieces.append(_SPECIAL + part)
            else:  # lower case letter by letter: a sigma at a word's end is like any other
                pieces += self._pieces.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        found = split_words(pa.array([_END.join([*pieces, ""])], pa.large_string()), _IN_PIECES, AS_WRITTEN)
        _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        starts, ends = found.starts[first], found.ends[first] + 1
        word_end = found.data[starts] == ord(_WORD_END)
        lengths = np.where(word_end, 0, ends - starts)
        # the distinct pieces, one after another
        data = found.data[_runs(starts, lengths)]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        tokens = self._encode_pieces(data, starts[~word_end], ends[~word_end])
        made = np.concatenate([[0], np.cumsum(tokens >= 0)])
        counts = made[ends] - made[starts]
        flat = tokens[tokens >= 0].astype("<u4")[_runs(made[starts][which], counts[which])]
        return flat, np.concatenate([[0], np.cumsum(counts[which])[word_end[which]]])


class Spellings:
    """The spellings of all token ids, each with a blank before it, as one string and their offsets."""

    def __init__(self, description: str):
        stored = json.loads(description)
        shown = {i: t for t, i in stored["model"]["vocab"].items()}
        shown |= {t["id"]: t["content"] for t in stored["added_tokens"]}
        texts = [(" " + shown.get(i, "")).encode() for i in range(max(shown) + 1)]
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])


@functools.lru_cache(maxsize=2)
def _vocabulary(description: str) -> Vocabulary:
    return Vocabulary(description)


@functools.lru_cache(maxsize=2)
def _spellings(description: str) -> Spellings:
    return Spellings(description)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i]`` of all runs, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _binary(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One binary or text value per text, ``bounds`` being byte positions in ``values``."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``ids``: the whole text's token ids as little-endian unsigned
    32-bit integers.

    Null and empty texts have no ids (an empty value). Rows are independent, so repeated rows and
    ties need no rule; other columns stay, but for one already named ``ids``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        stored = docs.sparkSession.sparkContext.broadcast(f.read())

    def block(texts: pa.Array) -> list[pa.Array]:
        vocabulary = _vocabulary(stored.value)
        words = split_words(texts, BLANK_SEPARATED, AS_WRITTEN)
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        raw = words.data.tobytes()
        flat, bounds = vocabulary.encode_words(
            [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())])
        lengths = np.diff(bounds)
        ids = flat[_runs(bounds[:-1][which], lengths[which])]
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        return [_binary(ids, 4 * ends[words.bounds], pa.binary())]

    return add_block_columns(docs, text, [T.StructField("ids", T.BinaryType())], block, block_bytes=ENCODED_BYTES)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the spellings of ``ids``, blanks between them, as
    a vocabulary without a decoder of its own gives them back. No ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        stored = encoded.sparkSession.sparkContext.broadcast(f.read())

    def block(packed: pa.Array) -> list[pa.Array]:
        spellings = _spellings(stored.value)
        values = packed.fill_null(b"")
        bounds = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset)
        data = values.buffers()[2]
        ids = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].view("<u4") if data else np.zeros(0, "<u4")
        of_text = (bounds - bounds[0]) // 4
        starts, ends = spellings.offsets[ids], spellings.offsets[ids + np.uint32(1)]
        heads = of_text[:-1][np.diff(of_text) > 0]
        starts = starts.copy()
        starts[heads] += 1  # no blank before a text's first token
        lengths = ends - starts
        places = np.concatenate([[0], np.cumsum(lengths)])
        return [_binary(spellings.letters[_runs(starts, lengths)], places[of_text], pa.string())]

    return add_block_columns(encoded, "ids", [T.StructField("decoded", T.StringType())], block,
                             block_bytes=DECODED_BYTES)
