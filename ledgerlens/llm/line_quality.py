"""Document quality from a conditional random field over lines.

Every line is good or bad.  A line's evidence comes from the look of its own text and of the
lines before and after it, and neighbouring lines tend to share their label; both kinds of
weights are fitted together on documents whose label all their lines take.  A document's score is
the chance that its lines are good, from forward and backward messages, weighted by line length.

Null and empty texts are one empty line.  Repeated rows score alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import held_out, in_slices, labelled_sample, read_table

#: Most labelled documents that one fit learns from, and how often it goes through them.
MAX_TRAINING_ROWS, PASSES = 8_000, 4
#: Scores from here on mark a document as good.
THRESHOLD = 0.7

#: Kinds of bytes, counted for each line; letters outside ASCII count as lower case.
KINDS = 8
KIND = np.full(256, 1, np.int64)
for kind, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"", b"0123456789", b" \t", b".,;:?'\"-()", b"!", b"|<>{}[]=/\\_",
                              b"#$%&*@^~+`")):
    KIND[list(chars)] = kind
OWN = KINDS + 3
WIDTH = 3 * OWN + 1


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Length of each line in bytes, and its features: its own, its neighbours' and a constant."""
    data = (text or "").encode()
    chars = np.frombuffer(data, np.uint8)
    ends = np.append(np.flatnonzero(chars == 10), len(chars))
    length = np.diff(ends, prepend=-1) - 1
    n = len(ends)
    line = np.repeat(np.arange(n), np.diff(ends, prepend=-1))[: len(chars)]
    counts = np.bincount(line * KINDS + KIND[chars], minlength=n * KINDS).reshape(n, KINDS)
    lines = data.split(b"\n")
    first = {}
    repeated = [first.setdefault(x, i) != i for i, x in enumerate(lines)]
    own = np.column_stack([counts / np.maximum(length, 1)[:, None] * 3, np.log1p(length) / 5,
                           np.minimum(length / (counts[:, 3] + 1), 30) / 10, repeated])
    edge = np.zeros((1, OWN))
    return length, np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((n, 1))])


def messages(evidence: list[float], stay: float) -> list[float]:
    """For each line, the log-odds that the lines before it lend to it being good."""
    m, out, same = 0.0, [], exp(stay)
    for u in evidence:
        out.append(m)
        odds = exp(max(-30.0, min(30.0, m + u)))
        m = log((odds * same + 1) / (odds + same))
    return out


def marginals(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of each line to be good, and the log-odds from its left and its right with its own."""
    own = x @ weights[:-1]
    evidence = own.tolist()
    before = np.array(messages(evidence, weights[-1]))
    after = np.array(messages(evidence[::-1], weights[-1]))[::-1]
    return 1 / (1 + np.exp(-np.clip(own + before + after, -30, 30))), own + before, own + after


def gradient(x: np.ndarray, label: int, weights: np.ndarray) -> np.ndarray:
    """Of the log-likelihood of all lines having the document's label."""
    good, left, right = marginals(x, weights)
    a, b, same = np.exp(np.clip(left[:-1], -30, 30)), np.exp(np.clip(right[1:], -30, 30)), exp(weights[-1])
    agree = (a * b + 1) * same
    return np.append((label - good) @ x, (1 - agree / (agree + a + b)).sum())


def fit(sample: DataFrame) -> np.ndarray:
    """Weights of the features and, last, of neighbouring lines sharing a label.

    One task steps through the bounded sample; rows come with ``text``, ``label`` and ``turn``.
    """
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = [(line_features(t)[1].astype(np.float32), y) for b in batches
                for t, y in zip(b["text"], b["label"], strict=True)]
        w, seen, mean = np.zeros(WIDTH + 1), np.full(WIDTH + 1, 1e-3), np.zeros(WIDTH + 1)
        for step in range(PASSES):
            for x, y in docs:
                g = gradient(x, y, w) / len(x) - 1e-4 * w
                seen += g * g
                w = w + 0.3 * g / np.sqrt(seen)
                w[-1] = min(w[-1], 6.0)
                if step == PASSES - 1:
                    mean += w / len(docs)
        yield pd.DataFrame({"at": range(WIDTH + 1), "weight": mean})

    rows = (sample.select("text", "label", "turn", F.col("doc_id").cast("string").alias("doc_id"))
            .repartition(1).sortWithinPartitions("turn", "doc_id").mapInPandas(learn, "at int, weight double").collect())
    weights = np.zeros(WIDTH + 1)
    for r in rows:
        weights[r.at] = r.weight
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better), ``n_lines`` and ``n_bad_lines``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text in b["text"]:
                length, x = line_features(text)
                good = marginals(x, weights)[0]
                rows.append((np.average(good, weights=length + 1), len(good), int((good < 0.5).sum())))
            yield pd.DataFrame({"doc_id": b["doc_id"]}).join(
                pd.DataFrame(rows, index=b.index, columns=["score", "n_lines", "n_bad_lines"]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(in_slices, run, f"doc_id {kind}, score double, n_lines long, n_bad_lines long")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    weights = fit(labelled_sample(docs, read_table(spark, sf_dir, "labels"), "quality", MAX_TRAINING_ROWS))
    return score(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_lines", "n_bad_lines")
