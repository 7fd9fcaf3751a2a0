"""Classifying texts as toxic by how well toxic and ordinary wording compress them.

Two zstandard dictionaries are made from labelled texts, one of the words that toxic texts use far
more, one of words of ordinary texts. Each word of a text is a window, compressed with either
dictionary and followed by the same short text, as the compressor finds nothing in a block's last
bytes. A window counts if the toxic dictionary explains it whole, in one reference, and the ordinary
one needs clearly more. Wider windows would drown a single insult among ordinary words. The largest
difference and the number of such windows become a probability, calibrated on other labelled texts.

The dictionaries' content is chosen by comparing the classes, as the library's own trainer goes by
frequency alone and would fill both with the words that all texts share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.llm.frames import add_block_columns
from switchyard.llm.words import LETTERS_AND_DIGITS, LOWER, Words, mix, split_words

# Labelled texts of each class that a model is fitted on.
SAMPLE = 2_000
# Bytes that one reference takes, and that the toxic dictionary must save at least.
_REFERENCE, _CLEAR = 3, 3


def _contexts(texts: list[str]) -> tuple[dict[bytes, int], int]:
    """For each word the number of different word pairs it ends or begins, and the number of
    words. Copies of a text bring no new pairs, so their words do not look frequent."""
    words = split_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
    h, spelled = words.hashes, LOWER[words.data].tobytes()
    before, after = np.roll(h, 1), np.roll(h, -1)
    _, one = np.unique(mix(before * np.uint64(3) + h), return_index=True)
    _, two = np.unique(mix(after[one] * np.uint64(5) + h[one]), return_index=True)
    kept = one[two]
    _, first, counts = np.unique(h[kept], return_index=True, return_counts=True)
    places = kept[first]
    return {spelled[a:b]: n for a, b, n in zip(words.starts[places].tolist(), words.ends[places].tolist(),
                                               counts.tolist())}, len(h)


def _content(words: list[bytes], size: int) -> bytes:
    """Words as dictionary content, the first nearest to its end, where references are cheapest."""
    taken, used = [], 0
    for word in words:
        used += len(word) + 1
        if used > size:
            break
        taken.append(word)
    return b" " + b" ".join(reversed(taken)) + b" "


@dataclass
class ToxicityModel:
    """Dictionary contents, the text that follows every window, and the calibration's weights."""

    toxic: bytes
    ordinary: bytes
    closing: bytes
    weights: np.ndarray

    def _lengths(self, content: bytes, windows: bytes, bounds: bytes) -> np.ndarray:
        settings = zstandard.ZstdCompressionParameters(
            window_log=13, hash_log=10, chain_log=10, search_log=6, target_length=64, min_match=4,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_dict_id=0, write_checksum=0)
        known = zstandard.ZstdCompressionDict(content + self.closing, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        packed = zstandard.ZstdCompressor(dict_data=known, compression_params=settings).multi_compress_to_buffer(
            zstandard.BufferWithSegments(windows, bounds))
        return np.fromiter(map(len, packed), np.int64, len(packed))

    def features(self, words: Words) -> np.ndarray:
        """For each text the largest difference and the logarithm of the number of windows that count."""
        texts = len(words.bounds) - 1
        out = np.zeros((texts, 2))
        if not len(words.hashes):
            return out
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        spelled = LOWER[words.data].tobytes()
        windows = [b" %b%b" % (spelled[a:b], self.closing) for a, b in
                   zip(words.starts[first].tolist(), words.ends[first].tolist())]
        windows.append(b" " + self.closing)
        ends = np.cumsum([len(w) for w in windows])
        bounds = np.empty((len(windows), 2), np.uint64)
        bounds[:, 0] = np.append(0, ends[:-1])
        bounds[:, 1] = ends - np.append(0, ends[:-1])
        joined, bounds = b"".join(windows), bounds.tobytes()
        toxic = self._lengths(self.toxic, joined, bounds)
        saved = self._lengths(self.ordinary, joined, bounds) - toxic
        saved = np.where((toxic <= toxic[-1] + _REFERENCE) & (saved >= _CLEAR), saved, 0)[which]
        owners = words.owners()
        np.maximum.at(out[:, 0], owners, saved)
        out[:, 1] = np.log1p(np.bincount(owners, saved > 0, texts))
        return out

    def score(self, words: Words) -> np.ndarray:
        found = self.features(words)
        return 1 / (1 + np.exp(-(self.weights[0] + found @ self.weights[1:])))


def _calibrate(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge."""
    x = np.column_stack([np.ones(len(found)), found])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """A model from labelled texts: dictionaries from the even ones, calibration on the odd ones.
    Without texts of both classes every text scores 0.0 or 1.0, whatever the labels say."""
    made = {label: [t for t, y in zip(texts[::2], toxic[::2]) if y == label] for label in (0, 1)}
    (bad, n_bad), (good, n_good) = (_contexts(made[label]) for label in (1, 0))
    least = max(4, 0.02 * len(made[1]))
    marked = [w for w, n in bad.items() if n >= least
              and (n + 0.5) / (n_bad + 1) > 20 * (good.get(w, 0) + 0.5) / (n_good + 1)]
    common = sorted(good, key=lambda w: (-good[w], w))
    model = ToxicityModel(_content(sorted(marked, key=lambda w: (len(w), w)), 4096), _content(common, 512),
                          _content(common, 16), np.zeros(3))
    labels = np.array(toxic[1::2], float)
    if len(set(toxic)) < 2 or not len(labels):
        model.weights = np.array([50.0 if toxic and toxic[0] else -50.0, 0, 0])
        return model
    found = np.concatenate([model.features(split_words(pa.array([t], pa.string()), LETTERS_AND_DIGITS))
                            for t in texts[1::2]])
    model.weights = _calibrate(found, labels)
    return model


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from at most ``sample`` labelled documents of each class, taken by a hash of their
    ids. Null labels and labels without a document are left out; null texts count as empty."""
    rows = None
    for label in (0, 1):
        some = labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(sample)
        rows = some if rows is None else rows.union(some)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(rows), "doc_id")
    found = sorted((row["doc_id"], row["text"], row["toxic"]) for row in found.collect())
    return fit([text for _, text, _ in found], [label for _, _, label in found])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic. Null and empty texts
    get the score of a text without any mark of toxicity; a column named ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def block(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(shared.value.score(split_words(texts, LETTERS_AND_DIGITS)), pa.float64())]

    return add_block_columns(docs, text, [T.StructField("score", T.DoubleType())], block)


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by its id alone."""
    return F.crc32(doc_id.cast("string")) % folds
