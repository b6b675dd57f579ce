"""Runs of repeated words, against a search of every period."""

import random

import numpy as np

from ledgerlens.llm import repetition

DOCS = "doc_id long, text string, start string"


def expected_runs(w: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(w) // 4 + 1):
        x = 0
        while x < len(w) - q:
            y = x
            while y < len(w) - q and w[y] == w[y + q]:
                y += 1
            if y + q - x >= max(6, 4 * q):
                found.setdefault((x, y + q), q)
            x = max(y, x) + 1
    return sorted(((x, y, q) for (x, y), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[int]:
    """Words as numbers: random ones, and periods repeated within and after each other."""
    out: list[int] = []
    for _ in range(rng.choice([1, 3, 6])):
        unit = rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.choice([1, 2, 3, 5, 17]))
        if rng.random() < 0.4:
            unit = unit * rng.choice([2, 4, 6]) + rng.choices(range(3), k=2)
        out += (unit * 12)[: rng.choice([4, 9, len(unit) * 4, len(unit) * 4 - 1, len(unit) * 7 + 1])]
        out += rng.choices(range(60), k=rng.choice([0, 0, 1, 30]))
    return out


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(5)
    for _ in range(150):
        texts = [made_up(rng) for _ in range(rng.choice([1, 8]))]
        doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        found = repetition.find_runs(np.array(sum(texts, []), np.int64), doc)
        at = 0
        for i, t in enumerate(texts):
            assert [(x - at, y - at, q) for x, y, q in found.get(i, [])] == expected_runs(t), t
            at += len(t)


def test_collapsed_documents(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a b c", "x"), (4, "go a b\na b\ta b a b a end", "x"), (4, "no no no no no no", "x"),
            (None, "no no no no no", "x"), (5, " ".join(["w", "v"] * 50_000), "x")]
    found = {(r.doc_id, r.n_runs): r for r in repetition.collapse_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == 6 and {k for k, r in found.items() if r.start is None} == {(1, 0), (2, 0), (3, 0), (None, 0)}
    frame = [(r.start, r.length, r.period, r.exponent_milli, r.text) for r in
             repetition.collapse_runs(spark.createDataFrame(rows[3:5] + rows[6:], DOCS)).collect()]
    assert sorted(frame) == [(0, 6, 1, 6000, "no"), (0, 100_000, 2, 50_000_000, "w v"), (1, 9, 2, 4500, "go a b end")]


def test_empty_table(spark):
    found = repetition.collapse_runs(spark.createDataFrame([], DOCS), keep_text=False)
    assert found.count() == 0 and found.columns[-1] == "collapsed_sha256"
