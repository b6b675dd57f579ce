"""Grouping spelling variants: words one edit apart, and the more frequent form of each.

Words are points whose coordinates count their letters.  One replaced letter moves a point by two at
most (in sums of absolute differences), one inserted or deleted letter by one.  So the words near
another are sought in a k-d tree over the words of the same length and in one over those that are a
letter longer, leaving out all boxes too far away; what remains is compared letter by letter.

The upper levels of each tree are laid out from a bounded sample of the words and cut them into cells, which
Spark deals out.  Every word lives in one cell and is looked up in all cells within reach, so the sample
decides how even the cells are, never what is found.  A task builds the lower levels of its cells.

Words are runs of Latin letters (ASCII and U+00C0 to U+00FF), with only A to Z lower-cased.  Null and empty
texts have none.  Repeated rows count each time; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import drawn

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Code points of the shortest word, and occurrences that a word needs.
SHORTEST, FEWEST = 5, 3
#: Words that lay out the trees, at most; words that a cell should hold.
MAX_SAMPLE, CELL_WORDS = 100_000, 20_000
#: Points of a leaf in a task's tree; pairs of words compared at once.
LEAF_POINTS, PAIRS_AT_ONCE = 16, 1 << 19
#: Letters share these many coordinates; a to z have one each.
COORDINATES, MOST_COUNTED = 32, 127


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and ``n`` of the words long and frequent enough."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (docs.select(F.explode(F.regexp_extract_all(F.translate("text", upper, lower), F.lit(LETTERS), F.lit(0))).alias("word"))
            .where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest))


def letter_counts(words: list[str]) -> np.ndarray:
    """A row for each word; 127 stands for all higher counts, which brings no two words further apart."""
    size = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    place = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (COORDINATES - 26))
    own = np.repeat(np.arange(len(words)), size)
    counts = np.bincount(own * COORDINATES + place, minlength=len(words) * COORDINATES)
    return np.minimum(counts, MOST_COUNTED).astype(np.int8).reshape(-1, COORDINATES)


def halves(points: np.ndarray) -> tuple[int, int, np.ndarray] | None:
    """The coordinate and value that cut the points most evenly, and which points are not above it."""
    middle = np.sort(points, axis=0)[(len(points) - 1) // 2]
    best = None
    for value in (middle, middle - 1):
        share = (points <= value).mean(axis=0)
        at = int(np.abs(share - 0.5).argmin())
        if 0 < share[at] < 1 and (best is None or abs(share[at] - 0.5) < best[0]):
            best = abs(share[at] - 0.5), at, int(value[at])
    return best and (best[1], best[2], points[:, best[1]] <= best[2])


def within(points: np.ndarray, low: np.ndarray, high: np.ndarray, reach: int) -> np.ndarray:
    """Places of the points that are at most ``reach`` away from a box."""
    return np.flatnonzero((np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(axis=1, dtype=np.int16) <= reach)


class Cells:
    """The upper levels of one k-d tree for each word length."""

    def __init__(self, sample: list[str], most: float):
        """``most``: words of the sample that a cell should hold."""
        by_length: dict[int, list[str]] = {}
        for w in sample:
            by_length.setdefault(len(w), []).append(w)
        self.n = 0
        self.trees = {length: self._cut(letter_counts(words), max(most, 8), np.zeros(COORDINATES, np.int8),
                                        np.full(COORDINATES, MOST_COUNTED, np.int8)) for length, words in by_length.items()}

    def _cut(self, points: np.ndarray, most: float, low: np.ndarray, high: np.ndarray) -> tuple:
        """A node: its box, and either its two parts or the number of its cell."""
        cut = halves(points) if len(points) > most else None
        if cut is None:
            self.n += 1
            return low, high, self.n
        at, value, below = cut
        ceiling, floor = high.copy(), low.copy()
        ceiling[at], floor[at] = value, value + 1
        return low, high, (self._cut(points[below], most, low, ceiling), self._cut(points[~below], most, floor, high))

    def near(self, points: np.ndarray, length: int, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell of a length with the points at most ``reach`` from its box; cell 0 if the sample had no such word."""
        if length not in self.trees:
            yield 0, np.arange(len(points))
            return
        todo = [(self.trees[length], np.arange(len(points)))]
        while todo:
            (low, high, parts), asked = todo.pop()
            asked = asked[within(points[asked], low, high, reach)]
            if isinstance(parts, tuple):
                todo += [(part, asked) for part in parts if len(asked)]
            elif len(asked):
                yield parts, asked


def search(points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of points and queries at most ``reach`` apart, from a k-d tree built on the way down."""
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        mine, asked = todo.pop()
        own = points[mine]
        asked = asked[within(queries[asked], own.min(axis=0), own.max(axis=0), reach)]
        if not len(asked):
            continue
        cut = halves(own) if len(mine) > LEAF_POINTS else None
        if cut:
            todo += [(mine[cut[2]], asked), (mine[~cut[2]], asked)]
            continue
        for k, point in zip(mine, own, strict=True):
            near = asked[within(queries[asked], point, point, reach)]
            yield np.full(len(near), k), near


def close_words(longer: list[str], shorter: list[str], reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in two lists, each of words of one length, of the words one edit apart.

    Words of the same letters are one point, so the tree is searched once for all of them.
    """
    sides = []
    for words in (longer, shorter):
        points, own = np.unique(letter_counts(words), axis=0, return_inverse=True)
        order = np.argsort(own, kind="stable")
        ends = np.cumsum(np.bincount(own, minlength=len(points)))
        sides.append((np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1), points, order, ends))
    (mine, points, order, ends), (theirs, queries, their_order, their_ends) = sides
    sizes, their_sizes = np.diff(ends, prepend=0), np.diff(their_ends, prepend=0)

    def compare(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every word of each point in ``a`` with every one of the point in ``b`` beside it."""
        n = sizes[a] * their_sizes[b]
        for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(np.cumsum(n) // PAIRS_AT_ONCE)) + 1):
            x, y, m = a[part], b[part], n[part]
            pair = np.repeat(np.arange(len(part)), m)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(m) - m, m)
            i = order[(ends - sizes)[x][pair] + k // their_sizes[y][pair]]
            j = their_order[(their_ends - their_sizes)[y][pair] + k % their_sizes[y][pair]]
            real = one_edit(mine[i], theirs[j])
            yield i[real], j[real]

    found, n = [], 0
    for pair in search(points, queries, reach):
        found.append(pair)
        n += len(pair[0])
        if n >= PAIRS_AT_ONCE:
            yield from compare(*map(np.concatenate, zip(*found, strict=True)))
            found, n = [], 0
    if n:
        yield from compare(*map(np.concatenate, zip(*found, strict=True)))


def one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether the words of each row, as letters, differ by one replaced letter or by one that only the longer has."""
    n = shorter.shape[1]
    if longer.shape[1] == n:
        return (longer != shorter).sum(axis=1) == 1
    same = longer[:, :n] == shorter
    ahead = np.where(same.all(axis=1), n, same.argmin(axis=1))
    # From the first difference on, the longer word's letters stand one place further on.
    return ((longer[:, 1:] == shorter) | (np.arange(n) < ahead[:, None])).all(axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and the latter's ``near_n``, both ways, of all words one edit apart."""
    total = max(1, words.count())
    share = min(1.0, MAX_SAMPLE / total)
    sample = [r.word for r in words.where(drawn(F.col("word"), share)).select("word").collect()]
    sent = words.sparkSession.sparkContext.broadcast(Cells(sample, CELL_WORDS * share))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for length, rows in b.groupby(b["word"].str.len()):
                points = letter_counts(rows["word"].tolist())
                for longer, reach, looked_up in ((0, 0, False), (0, 2, True), (1, 1, True)):
                    for cell, near in sent.value.near(points, int(length) + longer, reach):
                        yield rows.iloc[near].assign(length=int(length) + longer, cell=cell, looked_up=looked_up)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        found = []
        home = cell[~cell["looked_up"]]
        asked = cell[cell["looked_up"]]
        length = int(cell["length"].iloc[0])
        for size, reach in ((length, 2), (length - 1, 1)):
            others = asked[asked["word"].str.len() == size]
            if not len(others) or not len(home):
                continue
            for a, b in close_words(home["word"].tolist(), others["word"].tolist(), reach):
                if len(a):
                    x, y = (rows[["word", "n"]].iloc[k].to_numpy() for rows, k in ((home, a), (others, b)))
                    found.append(np.hstack([y[:, :1], x]))
                    if size < length:
                        found.append(np.hstack([x[:, :1], y]))
        return pd.DataFrame(np.vstack([np.empty((0, 3), object), *found]), columns=["word", "near", "near_n"]).astype({"near_n": np.int64})

    return (words.mapInPandas(deal, "word string, n long, length int, cell int, looked_up boolean")
            .groupBy("length", "cell").applyInPandas(compare, "word string, near string, near_n long"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last of the forms that follow from each word of ``forms`` (``word``, ``form``).

    Each round follows twice as many forms as the one before.  A form is at least twice as frequent as its
    word, so there are few rounds and no circles.
    """
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                           F.col("further").isNotNull().alias("moved")).checkpoint()
        if not ahead.where("moved").head(1):
            return ahead.select("word", "root")
        ahead = ahead.select("word", "root")


def variants(docs: DataFrame) -> DataFrame:
    """Every word with its frequency ``n``, the number of words near it, and its more frequent form.

    ``form`` is the most frequent near word (of equals the first in code-point order) if it is at least twice as
    frequent as the word, else null; ``root`` is what following the forms leads to, the word itself if it has none.
    """
    words = word_counts(docs).checkpoint()
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    known = (words.join(best, "word", "left")
             .withColumn("form_n", F.when(-F.col("best.less") >= 2 * F.col("n"), -F.col("best.less")))
             .withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.near"))).checkpoint())
    return (known.join(roots(known.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
