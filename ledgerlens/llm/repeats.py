"""Removing long passages that repeat anywhere in a corpus, exactly.

The search recompresses the corpus in rounds.  A round names each run of one token, then splits all
names in two halves by their hash and names each pair of a left and a right one.  Names are hashes
of what they stand for, so all tasks give the same name to the same words without asking each
other, and equal passages turn into equal symbols but for their rims.  Each symbol also knows its
reach: the words that it depends on.  So where a symbol occurs once in the whole corpus, no passage
that holds its reach can repeat.  This proves nearly all unrepeated text to be so, for a small
share of the cost of looking at every window; the windows that remain are compared in full.

Words are runs of anything but ASCII white space, unchanged.  Windows lie in one document.  Null and
empty texts have no words, and texts shorter than a window lose none.  A document that is in the
input twice loses every word that a window covers, in both places.

Words, symbols and windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import in_slices, read_table

WINDOW = 35
#: Rounds of naming, and the share of the last round's symbols that is looked up (one in so many).
ROUNDS, ONE_IN = 3, 3
#: Characters of text worked on at once.
GROUP_CHARS = 600_000
MOST_CACHED_WORDS = 150_000
#: More than any place in a document.
ONCE = 1 << 32
#: A reach that no window holds.
BEYOND = 1 << 40

ODD = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)


class WordHashes(dict):
    """Hash of each word met so far, emptied when it outgrows its bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_CACHED_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def groups(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows in slices of some ``GROUP_CHARS`` characters."""
    size = rows["text"].str.len().fillna(0).cumsum() // GROUP_CHARS
    for _, part in rows.groupby(size.to_numpy(), sort=False):
        yield part


def tokens(texts: pd.Series, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in a row, and the number of words of each text."""
    words = [t.encode().split() if t else [] for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    return np.fromiter((hashes[w] for each in words for w in each), np.uint64, sizes.sum()), sizes


class Symbols:
    """Symbols of neighbouring documents: their names, documents and reaches (``low`` to ``high``)."""

    def __init__(self, names: np.ndarray, sizes: np.ndarray):
        self.names, self.doc = names, np.repeat(np.arange(len(sizes)), sizes)
        self.low = np.arange(len(names))
        self.high = self.low + 1

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Low end of the reach on the left and high end on the right, beyond all at a text's ends."""
        same = self.doc[1:] == self.doc[:-1]
        return np.append(-BEYOND, np.where(same, self.low[:-1], -BEYOND)), np.append(np.where(same, self.high[1:], BEYOND), BEYOND)

    def keep(self, chosen: np.ndarray) -> None:
        self.names, self.doc, self.low, self.high = (x[chosen] for x in (self.names, self.doc, self.low, self.high))

    def name_runs(self) -> None:
        """A run ends where its neighbours differ, so its reach takes them in."""
        if not len(self.names):
            return
        left, right = self.neighbours()
        first = np.append(True, (self.names[1:] != self.names[:-1]) | (self.doc[1:] != self.doc[:-1]))
        at = np.flatnonzero(first)
        length = np.diff(np.append(at, len(first)))
        self.low = np.minimum(self.low, left)
        self.high[at] = np.maximum(self.high, right)[at + length - 1]
        self.keep(at)
        self.names = np.where(length > 1, mix(self.names * ODD + length.astype(np.uint64)), self.names)

    def name_pairs(self, salt: int) -> None:
        """A symbol left alone owes that to the neighbour that it might have paired with."""
        if not len(self.names):
            return
        left, right = self.neighbours()
        second = (mix(self.names + np.uint64(salt)) >> np.uint64(63)).astype(bool)
        pair = np.append(~second[:-1] & second[1:] & (self.doc[1:] == self.doc[:-1]), False)
        follows = np.append(False, pair[:-1])
        low = np.where(second & ~follows, np.minimum(self.low, left), self.low)
        high = np.where(~second & ~pair, np.maximum(self.high, right), self.high)
        at = np.flatnonzero(pair)
        self.names[at] = mix(self.names[at] * ODD ^ mix(self.names[at + 1] + np.uint64(1)))
        self.low, self.high = low, high
        self.low[at], self.high[at] = np.minimum(low[at], low[at + 1]), np.maximum(high[at], high[at + 1])
        self.keep(~follows)


def symbols(docs: DataFrame) -> DataFrame:
    """``name``, ``row`` and ``reach`` of the symbols to look up.

    A reach is its first word's place in the document times 64, plus its length.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            for part in groups(b):
                names, sizes = tokens(part["text"], hashes)
                s = Symbols(names, sizes)
                for k in range(ROUNDS):
                    s.name_runs()
                    s.name_pairs(k + 1)
                s.keep((s.high - s.low <= WINDOW) & (mix(s.names + ODD) % np.uint64(ONE_IN) == 0))
                start = (np.cumsum(sizes) - sizes)[s.doc]
                yield pd.DataFrame({"name": s.names.view(np.int64), "row": part["row"].to_numpy()[s.doc],
                                    "reach": (s.low - start) * 64 + s.high - s.low})

    return docs.select("row", "text").transform(in_slices, run, "name long, row long, reach long")


def open_windows(n_words: int, reaches: np.ndarray | None) -> np.ndarray:
    """For each window of a document, whether no unique symbol's reach lies in it."""
    n = max(0, n_words - WINDOW + 1)
    if reaches is None or not n:
        return np.ones(n, bool)
    low, high = reaches // 64, reaches // 64 + reaches % 64
    held = np.zeros(n + 1, np.int64)
    np.add.at(held, np.minimum(np.maximum(high - WINDOW, 0), n), 1)
    np.add.at(held, np.minimum(low + 1, n), -1)
    return np.cumsum(held[:-1]) == 0


def windows(docs: DataFrame) -> DataFrame:
    """``window`` (its hash), ``row`` and ``at`` of the windows that no unique symbol rules out."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, powers = WordHashes(), np.ones(1, np.uint64)
        for b in batches:
            for part in groups(b):
                names, sizes = tokens(part["text"], hashes)
                if len(names) >= len(powers):
                    size = 2 * len(names)
                    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(size, x, np.uint64))) for x in (BASE, INVERSE))
                found = [np.flatnonzero(open_windows(n, reaches)) for n, reaches in zip(sizes, part["reaches"], strict=True)]
                at = np.concatenate(found)
                own = np.repeat(np.arange(len(part)), [len(x) for x in found])
                start = at + (np.cumsum(sizes) - sizes)[own]
                sums = np.append(np.uint64(0), np.cumsum(mix(names) * inverses[: len(names)])) if len(names) else names
                yield pd.DataFrame({"window": mix((sums[start + WINDOW] - sums[start]) * powers[start]).view(np.int64),
                                    "row": part["row"].to_numpy()[own], "at": at.astype(np.int32)})

    # The id is not needed here, but with it these columns are those of the last pass.
    return docs.select("doc_id", "text", "row", "reaches").transform(in_slices, run, "window long, row long, at int")


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, unless not kept, the remaining ``text``."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text", F.xxhash64(F.col("doc_id").cast("string"), "text").alias("row"))

    once = (symbols(texts).groupBy("name")
            .agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("row", "reach")]).where("n = 1"))
    unique = once.groupBy("row").agg(F.collect_list("reach").alias("reaches")).checkpoint()
    # Both uses below share one shuffle of the texts.
    beside = texts.repartition(parts, "row").join(unique.hint("shuffle_hash"), "row", "left")

    # One number holds the count and, for a window that occurs once, its place; null means very many.
    place = F.try_sum(F.col("at") + F.lit(ONCE)).alias("place")
    single = (windows(beside).groupBy("window").agg(F.min("row").alias("row"), place).where(F.col("place") < 2 * ONCE)
              .groupBy("row").agg(F.collect_list((F.col("place") - ONCE).cast("int")).alias("single")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for text, reaches, alone in zip(b["text"], b["reaches"], b["single"], strict=True):
                words = text.encode().split() if text else []
                repeated = open_windows(len(words), reaches)
                if alone is not None:
                    repeated[alone] = False
                edges = np.zeros(len(words) + 1, np.int64)
                starts = np.flatnonzero(repeated)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + WINDOW, -1)
                removed = np.cumsum(edges)[:-1] > 0
                kept = b" ".join([w for w, gone in zip(words, removed.tolist(), strict=True) if not gone] if len(starts) else words)
                out.append((len(words), int(removed.sum()), hashlib.sha256(kept).hexdigest(), *[kept.decode()] * keep_text))
            yield pd.DataFrame({"doc_id": b["doc_id"]}).join(
                pd.DataFrame(out, index=b.index, columns=["n_words", "n_removed", "kept_sha256", *["text"] * keep_text]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (beside.join(single.hint("shuffle_hash"), "row", "left")
            .transform(in_slices, run, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string" + ", text string" * keep_text))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of the words that each document keeps when repeated passages go."""
    return remove_repeats(read_table(spark, sf_dir, "documents"), keep_text=False)
