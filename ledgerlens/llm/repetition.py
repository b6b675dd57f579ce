"""Finding and collapsing runs: stretches of words that repeat with a fixed period, four times or more.

A run is a stretch of consecutive words with smallest period q, of ``max(6, 4 q)`` words at least, that
no neighbouring word extends.  Texts are compressed by a grammar: in each round, pairs of neighbouring
symbols become one symbol each, and where pairs overlap the more frequent one wins.  Every symbol
stands for two halves, and each run crosses the middle of the smallest symbol that holds it whole.  So
runs across the middle are sought once for each different symbol, then found again at all places where the
symbol stands, and pieces of the same run are merged.

Three neighbouring words in a run occur there at least three times.  Text without such words is left
out before, which is most of it.

Words are runs of anything but ASCII white space, unchanged.  Null and empty texts have none.  Repeated
rows get the same result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerlens.llm.corpus import in_slices

#: Repeats and words that a run has at least.
REPEATS, LEAST = 4, 6
#: Characters of text worked on at once.
GROUP_CHARS = 1_000_000


def named(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A small number for each different combination of keys, and how often it occurs."""
    mixed = np.zeros(len(keys[0]), np.int64)
    for k in keys:
        _, k = np.unique(k, return_inverse=True)
        mixed = mixed * (k.max(initial=0) + 1) + k
        if k is not keys[0] and mixed.max(initial=0) >= 1 << 31:
            mixed = np.unique(mixed, return_inverse=True)[1]
    _, name, count = np.unique(mixed, return_inverse=True, return_counts=True)
    return name, count


def repetitive(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in a run, and a number for each unbroken stretch of them."""
    at, part = np.arange(len(words)), doc
    while len(at) >= LEAST:
        w = words[at]
        inside = part[2:] == part[:-2]
        name, count = named(part[:-2], w[:-2], w[1:-1], w[2:])
        often = inside & (count[name] >= 3)
        # Stretches of neighbouring triples that are frequent; each covers two more words.
        edge = np.flatnonzero(np.diff(np.concatenate([[0], often.astype(np.int8), [0]])))
        first, last = edge[::2], edge[1::2] + 2
        kept = last - first >= LEAST
        first, size = first[kept], (last - first)[kept]
        places = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        if len(places) == len(at):
            return at, part
        at, part = at[places], np.repeat(np.arange(len(size)), size)
    return at[:0], part[:0]


def grammar(words: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every place of every symbol: its name, start, middle and end; names are different for different texts."""
    symbol, start = np.unique(words, return_inverse=True)[1].astype(np.int64), np.arange(len(words))
    end = start + 1
    found, used = [], int(symbol.max(initial=0)) + 1
    while len(symbol) > 1 and (joined := part[1:] == part[:-1]).any():
        name, count = named(symbol[:-1], symbol[1:])
        # The more frequent pair wins; of equals the one with the larger number, wherever it stands.
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(count, kind="stable")] = np.arange(1, len(count) + 1)
        weight = np.where(joined, rank[name], 0)
        change = np.append(True, weight[1:] != weight[:-1])
        odd = (np.arange(len(weight)) - np.flatnonzero(change)[np.cumsum(change) - 1]) % 2 == 1
        taken = np.flatnonzero((weight > 0) & ~odd & (weight >= np.append(0, weight[:-1])) & (weight >= np.append(weight[1:], 0)))
        found.append((used + name[taken], start[taken], start[taken + 1], end[taken + 1]))
        symbol[taken] = used + name[taken]
        end[taken] = end[taken + 1]
        used += len(count)
        kept = np.ones(len(symbol), bool)
        kept[taken + 1] = False
        symbol, start, end, part = symbol[kept], start[kept], end[kept], part[kept]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def agreement(words: np.ndarray, at: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The stretch around ``at``, within bounds, in which each word equals the one a period later."""
    left, right, step = at, at + 1, 16
    while right < high:
        stop = min(high, right + step)
        differ = words[right:stop] != words[right + period: stop + period]
        if differ.any():
            right += int(differ.argmax())
            break
        right, step = stop, step * 4
    step = 16
    while left > low:
        stop = max(low, left - step)
        differ = words[stop:left] != words[stop + period: left + period]
        if differ.any():
            left -= int(differ[::-1].argmax())
            break
        left, step = stop, step * 4
    return left, right


def runs_across(words: np.ndarray, pairs: list[int], places: dict[int, list[int]], start: int, middle: int, end: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the runs within bounds that hold the words on both sides of the middle.

    The pair of words there occurs again a period away, on the side where the run is longer.
    """
    at, reach = middle - 1, (end - start) // REPEATS
    same = places[pairs[at]]
    near = same[bisect_left(same, max(start, at - reach)): bisect_right(same, min(end - 2, at + reach))]
    found: list[tuple[int, int, int]] = []
    for other in sorted(near, key=lambda x: abs(x - at)):
        period, low = abs(other - at), min(other, at)
        if not period or any(x <= low and low + period + 2 <= y and period % q == 0 for x, y, q in found):
            continue
        left, right = agreement(words, low, period, start, end - period)
        if right + period - left >= max(LEAST, REPEATS * period):
            found.append((left, right + period, period))
    return found


def find_runs(words: np.ndarray, doc: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """For each text with runs, its runs as (start, end, period), ordered by start and period.

    ``words`` are those of all texts in a row, as numbers, and ``doc`` the text of each; starts count from
    the first word of all.
    """
    at, part = repetitive(words, doc)
    if not len(at):
        return {}
    w = words[at]
    name, start, middle, end = grammar(w, part)
    large = end - start >= LEAST
    name, start, middle, end = name[large], start[large], middle[large], end[large]
    pairs = named(w[:-1], w[1:])[0].tolist()
    places = defaultdict(list)
    for i, p in enumerate(pairs):
        places[p].append(i)

    order = np.argsort(name, kind="stable")
    heads = np.flatnonzero(np.append(True, name[order][1:] != name[order][:-1]))
    pieces = set()
    for i, head in enumerate(heads):
        k = order[head]
        found = runs_across(w, pairs, places, int(start[k]), int(middle[k]), int(end[k]))
        if found:
            for other in order[head: heads[i + 1] if i + 1 < len(heads) else len(order)]:
                shift = int(start[other] - start[k])
                pieces.update((q, x + shift, y + shift) for x, y, q in found)

    whole: dict[tuple[int, int], int] = {}
    current = None
    for q, x, y in [*sorted(pieces), (0, 0, 0)]:
        # Two runs of one period share less than a period.
        if current and current[0] == q and x <= current[2] - q:
            current = (q, current[1], max(y, current[2]))
            continue
        if current:
            whole.setdefault(current[1:], current[0])
        current = (q, x, y)
    out = defaultdict(list)
    for (x, y), q in whole.items():
        first = int(at[x])
        out[int(doc[first])].append((first, first + y - x, q))
    return {d: sorted(r, key=lambda r: (r[0], r[2])) for d, r in out.items()}


def collapse_runs(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Each document's runs and what is left of it when every run keeps only its first period.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 x length / period, rounded down) of
    the run with most repeats, null without runs; digests of the list of runs and of the words kept, joined
    by one space; and, unless not kept, that ``text``.
    """
    columns = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256", *["text"] * keep_text]

    def describe(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
        best = min(runs, key=lambda r: (-Fraction(r[1] - r[0], r[2]), r[0], r[2])) if runs else None
        gone = np.zeros(len(words) + 1, np.int64)
        for x, y, q in runs:
            gone[x + q] += 1
            gone[y] -= 1
        kept = b" ".join([w for w, n in zip(words, np.cumsum(gone).tolist(), strict=False) if not n] if runs else words)
        listed = "".join(f"{x},{y - x},{q}\n" for x, y, q in runs).encode()
        top = (best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4
        return (len(runs), *top, hashlib.sha256(listed).hexdigest(), hashlib.sha256(kept).hexdigest(), *[kept.decode()] * keep_text)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            size = b["text"].str.len().fillna(0).cumsum() // GROUP_CHARS
            for _, rows in b.groupby(size.to_numpy(), sort=False):
                texts = [t.encode().split() if t else [] for t in rows["text"]]
                sizes = np.array([len(t) for t in texts])
                numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
                words = np.fromiter((numbers[w] for t in texts for w in t), np.int64, sizes.sum())
                runs, starts = find_runs(words, np.repeat(np.arange(len(texts)), sizes)), np.cumsum(sizes) - sizes
                out = [describe(t, [(x - s, y - s, q) for x, y, q in runs.get(i, [])])
                       for i, (t, s) in enumerate(zip(texts, starts.tolist(), strict=True))]
                frame = pd.DataFrame(out, index=rows.index, columns=columns)
                frame[columns[1:5]] = frame[columns[1:5]].astype("Int64")
                yield pd.DataFrame({"doc_id": rows["doc_id"]}).join(frame)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(
        in_slices, run, f"doc_id {kind}, n_runs long, start long, length long, period long, exponent_milli long, "
                        "runs_sha256 string, collapsed_sha256 string" + ", text string" * keep_text)
