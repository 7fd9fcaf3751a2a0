"""Finding and removing passages of benchmark items in training texts.

The items' word sequences form one generalised suffix automaton. A text is streamed through it,
which gives at each word the length of the longest stretch ending there that some item contains.
Where that length reaches the window, the words of the window are hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.llm.frames import add_block_columns
from switchyard.llm.words import LETTERS_AND_DIGITS, mix, split_words
from switchyard.session import cut_lineage

# Words of items in one automaton (about 300 MB); more items take another pass over the texts.
AUTOMATON_WORDS = 400_000
_FILTER_SIZE = 1 << 20

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


class ItemAutomaton:
    """Suffix automaton over the word hashes of items, with the items of each window.

    A window is ``window`` consecutive words of an item; an item of fewer words, but not none, is
    one window as a whole."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if len(words)]
        for _, words in items:
            state = 0
            for word in words.tolist():
                state = self._extend(state, word)
        self.least = min([window, *(len(words) for _, words in items)])

        # The state that holds the last ``window`` words of each longer match.
        self.windowed = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if self.length[state] >= window:
                above = self.link[state]
                self.windowed[state] = state if self.length[above] < window else self.windowed[above]
        self.items: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for name, words in items:
            state = 0
            for at, word in enumerate(words.tolist()):
                state = self.next[state][word]
                if at + 1 >= window:
                    self.items[self.windowed[state]].add(name)
            if len(words) < window:
                self.short[state].append((len(words), name))

        # Words, or pairs of words, of the items: texts elsewhere need no walk.
        grams = [self._grams(words) for _, words in items]
        self.seen = np.zeros(_FILTER_SIZE, bool)
        for found in grams:
            self.seen[found] = True

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the item prefix that ends in state ``last``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = len(self.link)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[state] = (known if self.length[known] == self.length[last] + 1
                                else self._split(last, word, known))
        return state

    def _split(self, last: int, word: int, known: int) -> int:
        """A state of its own for the shorter stretches that end in ``known``."""
        state = len(self.link)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[known])
        self.link[known] = state
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _grams(self, words: np.ndarray) -> np.ndarray:
        grams = words if self.least == 1 else words[:-1] * np.uint64(3) + words[1:]
        return (mix(grams) & np.uint64(_FILTER_SIZE - 1)).astype(np.int64)

    def stretches(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Parts of ``words`` (begin, end) long enough for a window whose words, two by two, occur
        in items."""
        if len(words) < self.least:
            return
        flags = np.concatenate([[False], self.seen[self._grams(words)], [False]])
        edges = np.flatnonzero(flags[1:] != flags[:-1])
        more = self.least > 1
        for begin, end in zip(edges[::2].tolist(), (edges[1::2] + more).tolist()):
            if end - begin >= self.least:
                yield begin, end

    def walk(self, words: list[int]) -> Iterator[tuple[int, int, Iterable[str]]]:
        """Windows found in ``words``: begin, end and the items that have them."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= self.window:
                yield at + 1 - self.window, at + 1, self.items[self.windowed[state]]
            if self.short:
                above = state
                while above > 0:
                    for size, name in self.short.get(above, ()):
                        if size <= length:
                            yield at + 1 - size, at + 1, (name,)
                    above = self.link[above]


def _automata(items: DataFrame, window: int, item_id: str, text: str) -> Iterator[ItemAutomaton]:
    """Automata over all ``items``, each over a bounded number of words."""
    block: list[tuple[str, np.ndarray]] = []
    size = 0
    for row in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text).toLocalIterator():
        words = split_words(pa.array([row[1]], pa.string()), LETTERS_AND_DIGITS).hashes
        if block and size + len(words) > AUTOMATON_WORDS:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield ItemAutomaton(block, window)


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with what each text shares with ``items``.

    Added are ``n_words``; ``n_hit``, the words inside windows of items; ``leaked_items``, the ids
    (as text, sorted, each once) of items with a window in the text; ``leaked_spans``, the hit
    stretches as byte positions in the UTF-8 text. Words are runs of letters and digits, A-Z
    lower-cased. Null and empty texts have no words. Every row is judged alone, so repeated rows
    get equal results; repeated items count once; a null item id reads as the empty text. Without
    items nothing is hit. Columns of these four names are replaced."""
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
             T.StructField("leaked_items", T.ArrayType(T.StringType())),
             T.StructField("leaked_spans", SPANS)]
    context = docs.sparkSession.sparkContext
    out = docs
    for turn, automaton in enumerate(_automata(items, window, item_id, item_text)):
        shared = context.broadcast(automaton)

        def block(texts: pa.Array, *before: pa.Array, shared=shared) -> list[pa.Array]:
            automaton = shared.value
            words = split_words(texts, LETTERS_AND_DIGITS)
            found: list[list[str]] = [sorted(x) for x in before[0].to_pylist()] if before else [
                [] for _ in range(len(texts))]
            hit = np.zeros(len(words.hashes), bool)
            if before:
                for k, spans in enumerate(before[1].to_pylist()):
                    for span in spans:
                        a, b = np.searchsorted(words.starts, [span["start"] + words.texts[k],
                                                              span["end"] + words.texts[k]])
                        hit[a:b] = True
            owners = words.bounds[1:]
            for begin, end in automaton.stretches(words.hashes):
                while begin < end:  # a stretch may run over several texts
                    text_at = int(np.searchsorted(owners, begin, "right"))
                    stop = min(end, int(owners[text_at]))
                    for a, b, names in automaton.walk(words.hashes[begin:stop].tolist()):
                        hit[begin + a:begin + b] = True
                        found[text_at].extend(names)
                    begin = stop
            counts = np.concatenate([[0], np.cumsum(hit)])[words.bounds]
            return [pa.array(np.diff(words.bounds), pa.int64()), pa.array(np.diff(counts), pa.int64()),
                    pa.array([sorted(set(x)) for x in found], pa.list_(pa.string())),
                    _spans(words, hit)]

        if turn:  # one set of Python processes at a time
            out = cut_lineage(out)
        out = add_block_columns(out, text, added, block,
                                also=["leaked_items", "leaked_spans"] if turn else [])
    return out


def _spans(words, hit: np.ndarray) -> pa.Array:
    """Runs of hit words of each text as byte positions within it."""
    first = np.zeros(len(hit) + 1, bool)
    first[words.bounds[:-1]] = True
    first = first[:-1]
    before = np.concatenate([[False], hit[:-1]]) if len(hit) else hit
    begins = np.flatnonzero(hit & (first | ~before))
    after = np.concatenate([hit[1:], [False]]) if len(hit) else hit
    last = np.concatenate([first[1:], [True]]) if len(hit) else first
    ends = np.flatnonzero(hit & (last | ~after))
    owner = np.searchsorted(words.bounds, begins, "right") - 1
    places = words.texts[owner]
    values = pa.StructArray.from_arrays([pa.array(words.starts[begins] - places, pa.int64()),
                                         pa.array(words.ends[ends] - places, pa.int64())], ["start", "end"])
    offsets = np.searchsorted(begins, words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5,
                 text: str = "text") -> DataFrame:
    """``docs`` without the passages they share with ``items``.

    Every stretch of hit words is cut out of its text. A document of which more than ``max_share``
    of the words are hit goes altogether. Other documents keep their text to the byte."""
    found = find_items(docs, items, window, text)
    kept = found.where(F.col("n_hit") <= max_share * F.col("n_words"))

    def block(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        out = texts.to_pylist()
        for k, cut in enumerate(spans.to_pylist()):
            if cut:
                raw, at, parts = out[k].encode(), 0, []
                for span in cut:
                    parts.append(raw[at:span["start"]])
                    at = span["end"]
                out[k] = b"".join([*parts, raw[at:]]).decode()
        return [pa.array(out, pa.string())]

    cut = add_block_columns(kept, text, [T.StructField(text, T.StringType())], block, also=["leaked_spans"])
    return cut.select(*[F.col(f"`{c}`") for c in docs.columns])
