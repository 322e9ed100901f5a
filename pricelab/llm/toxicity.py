"""Toxicity by compression distance: text that a dictionary of toxic writing
compresses better than one of ordinary writing.

Two zstandard dictionaries are made, one of the words that labelled toxic
documents say more often than others, one of the commonest other words.  Each
word of a text, with its spaces, is a window; what counts is how many bytes
shorter it gets with the toxic dictionary.  A dictionary holds its words as
windows too, since a short word alone is too short a match to save anything.
A window is hot from a threshold on that is calibrated on labelled documents,
as are the size of the toxic dictionary and the score for each share of hot windows.

* A null or empty text, or one of white space, has no hot window and gets the
  score of such texts.
* Equal texts have equal scores.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm import rows

#: Labelled documents that the model is fitted to at most, of each label.
TOXIC_ROWS, ORDINARY_ROWS = 3000, 6000
#: Size of the ordinary dictionary, and those tried for the toxic one; in larger ones zstandard misses matches of so short an input.
ORDINARY_BYTES, TOXIC_BYTES = 4096, (256, 384, 512, 1024, 2048, 4096)
#: zstandard reads matches of its last bytes as plain ones, so that windows need some bytes after them.
TAIL = b" " + b"\n" * 8
REMEMBERED, LONG_WINDOW = 200_000, 64
#: Steps of the share of hot windows that have scores of their own.
STEPS = 12


@dataclass(frozen=True)
class Model:
    toxic: bytes
    ordinary: bytes
    threshold: int
    scores: tuple[float, ...]


def _distance(toxic: bytes, ordinary: bytes):
    """A function from a window to the bytes that the toxic dictionary saves."""
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=4, hash_log=15, chain_log=15, window_log=17, search_log=5, target_length=32,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    by_toxic, by_ordinary = (zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings).compress for d in (toxic, ordinary))
    known: dict[bytes, int] = {}

    def distance(word: bytes) -> int:
        saved = known.get(word)
        if saved is None:
            window = b" " + word + TAIL
            saved = len(by_ordinary(window)) - len(by_toxic(window))
            if len(known) >= REMEMBERED:
                known.clear()
            if len(word) <= LONG_WINDOW:
                known[word] = saved
        return saved

    return distance


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def _step(hot: int, words: int) -> int:
    """0 without hot windows, else 1 to ``STEPS`` by their share, two for each doubling; texts of one step share a score."""
    return min(STEPS, max(1, int(2 * math.log2(256 * hot / (words + 8))) + 1)) if hot else 0


def _dictionary(words: list[bytes], size: int) -> bytes:
    """The first of these words that fit, as windows, the first one last."""
    windows, left = [], size
    for word in words:
        left -= len(word) + 1 + len(TAIL)
        if left < 0:
            break
        windows.append(b" " + word + TAIL)
    return b"".join(reversed(windows)) or b" " + TAIL


def fit(labelled: Iterable[tuple[str | None, int]], ordinary_weight: float = 1.0) -> Model:
    """Dictionaries from three quarters of the labelled texts, threshold and scores from the rest.

    ``ordinary_weight`` is how many ordinary documents each of those given stands for, per toxic one.
    Texts are taken one by one; what is counted are numbers of their words.
    """
    number: dict[bytes, int] = {}
    texts = []
    for text, label in labelled:
        words = _words(text)
        ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words))
        texts.append((text or "", label, ids))
    texts = [(label, ids) for _, label, ids in sorted(texts, key=lambda x: x[:2])]
    random.Random(1).shuffle(texts)
    learn, rest = texts[len(texts) // 4 :], texts[: len(texts) // 4]
    found, size = np.zeros((2, len(number)), np.int64), [0, 0]
    for label, ids in learn:
        found[label, np.unique(ids)] += 1
        size[label] += 1
    m, n = (max(1, s) for s in size)
    ratio = (found[1] + 0.5) / n / ((found[0] + 0.5) / m)
    words = np.array(list(number), object)
    marks = (found[1] >= 3) & (ratio >= 8)
    in_order = lambda which, weight: [words[i] for i in sorted(np.flatnonzero(which).tolist(), key=lambda i: (-weight[i], words[i]))]
    telling = in_order(marks, found[1] * np.log(ratio))
    common = in_order((found[0] > 0) & ~marks, found[0])
    held = np.unique(np.concatenate([ids for _, ids in rest])) if rest else np.empty(0, np.int32)
    saving = np.zeros(len(number), np.int64)
    best = None
    ordinary = _dictionary(common, ORDINARY_BYTES)
    for most in TOXIC_BYTES:
        toxic = _dictionary(telling, most)
        distance = _distance(toxic, ordinary)
        saving[held] = [distance(w) for w in words[held]]
        saved = [(saving[ids], y) for y, ids in rest]
        for threshold in range(2, 12):
            steps = Counter((_step(int((s >= threshold).sum()), len(s)), y) for s, y in saved)
            scores, level, loss = [], 0.0, 0.0
            for step in range(STEPS + 1):
                yes, no = steps[step, 1], steps[step, 0] * ordinary_weight
                level = max(level, (yes + 0.1) / (yes + no + 1.0)) if yes + no else level
                scores.append(level)
                loss -= yes * math.log(level or 1) + no * math.log(1 - level)
            if best is None or loss < best[0]:
                best = (loss, Model(toxic, ordinary, threshold, tuple(scores)))
    return best[1]


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit to the labelled documents, up to ``TOXIC_ROWS`` and
    ``ORDINARY_ROWS`` of them, those with the smallest hashes of their ids."""
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    there = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    taken = {1: min(TOXIC_ROWS, there.get(1, 0)), 0: min(ORDINARY_ROWS, there.get(0, 0))}
    weight = (there[0] / taken[0]) / (there[1] / taken[1]) if taken[0] and taken[1] else 1.0
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for y, n in taken.items()]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows_ = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toLocalIterator()
    model = fit(((r.text, r.toxic) for r in rows_), weight)
    rows.release_memory()  # fitting takes far more than the model, and the session lives on
    return model


def score(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """``keep`` columns of every row and ``score``, from 0 to 1."""
    def make():
        distance = _distance(model.toxic, model.ordinary)

        def run(texts):
            words = [_words(t) for t in texts]
            return [[model.scores[_step(sum(distance(w) >= model.threshold for w in ws), len(ws))] for ws in words]]

        return run

    return rows.map_texts(docs, keep, "text", [("score", "double", pa.float64())], make)
