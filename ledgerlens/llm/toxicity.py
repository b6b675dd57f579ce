"""Toxicity scores from a sparse logistic regression trained online with FTRL-proximal steps.

A document's features are the distinct hashes of its words, word pairs and pairs that skip one
word, and of the stems of its longer words, as languages that build compounds vary an insult's
ending.  Every coordinate has its own learning rate, and the L1 term keeps all but the telling
coordinates at exactly zero, so the weights that the scoring tasks receive stay few: at most one
for each of the ``2 ** BITS`` coordinates, whatever the size of the corpus.

Without labels of both kinds nothing can be told apart: there are no weights and all texts score 0.

Null and empty texts have no features and get the score of the bias alone.  Repeated rows are
scored like any other; other columns of the input are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import held_out, in_slices, labelled_sample, read_table, send_few_rows

BITS = 20
#: Most labelled documents that one fit learns from.
MAX_TRAINING_ROWS = 12_000
#: Scores from here on mark a document as toxic.
THRESHOLD = 0.3

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the stems that longer words are also known by.
STEMS = (5, 7)
MOST_CACHED_WORDS = 100_000


class WordHashes(dict):
    """Hash of each word met so far, emptied when it outgrows its bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_CACHED_WORDS:
            self.clear()
        self[word] = h = zlib.crc32(word.encode())
        return h


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Coordinates of the words, word pairs, one-word skips and stems of a text; some repeat."""
    words = WORD.findall(text.lower()) if text else []
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)) + np.uint64(1)
    left = h * np.uint64(0x9E3779B97F4A7C15)
    pairs = left[:-1] ^ (h[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    skips = left[:-2] ^ (h[2:] * np.uint64(0x165667B19E3779F9))
    heads = [w[:k] for w in set(words) for k in STEMS if len(w) > k]
    stems = np.fromiter(map(hashes.__getitem__, heads), np.uint64, len(heads)) + np.uint64(1)
    return (np.concatenate([left, pairs * np.uint64(0xD6E8FEB86659FD93), skips * np.uint64(0xA0761D6478BD642F),
                            stems * np.uint64(0xE7037ED1A0B428DB)])
            >> np.uint64(64 - BITS)).astype(np.int64)


class Ftrl:
    """FTRL-proximal logistic regression over binary features; coordinate ``2 ** BITS`` is the bias."""

    def __init__(self, alpha: float = 0.15, beta: float = 1.0, l1: float = 1.0, l2: float = 0.5):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        before = self.n[at]
        self.n[at] = before + g * g
        self.z[at] += g - (np.sqrt(before + g * g) - np.sqrt(before)) / self.alpha * w


def fit(sample: DataFrame) -> dict[int, float]:
    """Non-zero weights by coordinate, from rows with ``text``, ``label`` and ``turn``.

    One task steps through the bounded sample in the order of ``turn``; features are extracted
    in parallel before.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            at = [np.unique(features(t, hashes)).astype(np.int32).tobytes() for t in b["text"]]
            yield pd.DataFrame({"turn": b["turn"], "doc_id": b["doc_id"], "label": b["label"], "at": at})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, seen = Ftrl(), set()
        for b in batches:
            seen.update(b["label"])
            for at, label in zip(b["at"], b["label"], strict=True):
                model.learn(np.append(np.frombuffer(at, np.int32), 2**BITS), label)
        if len(seen) < 2:
            return
        w = model.weights(np.arange(2**BITS + 1))
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"coordinate": kept, "weight": w[kept]})

    extracted = (sample.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "label", "turn")
                 .transform(in_slices, extract, "turn long, doc_id string, label int, at binary"))
    rows = (extracted.repartition(1).sortWithinPartitions("turn", "doc_id")
            .mapInPandas(learn, "coordinate long, weight double").collect())
    return {r.coordinate: r.weight for r in rows}


def scorer(weights: dict[int, float]) -> Callable[[Iterable[str | None]], np.ndarray]:
    """A function that scores texts, remembering the words it meets."""
    hashes, w = WordHashes(), np.zeros(2**BITS + 1)
    w[list(weights)] = list(weights.values())
    weighs = w != 0

    def rate(texts: Iterable[str | None]) -> np.ndarray:
        if not weights:
            return np.array([0.0 for _ in texts])
        found = (features(t, hashes) for t in texts)
        margin = np.array([w[np.unique(at[weighs[at]])].sum() for at in found]) + w[-1]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    return rate


def score(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more toxic) of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rate = scorer(sent.value)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": rate(b["text"])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(in_slices, run, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rate = scorer(sent.value)
        for t in texts:
            yield pd.Series(rate(t) >= THRESHOLD)

    send_few_rows(docs.sparkSession)
    return docs.where(~F.pandas_udf(run, "boolean")("text"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = read_table(spark, sf_dir, "documents")
    weights = fit(labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", MAX_TRAINING_ROWS))
    return score(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
