"""Spelling variants, against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import spelling

DOCS = "doc_id long, text string, word string"


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list) -> list[tuple]:
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: k for w, k in Counter(w for w in lower if len(w) >= 5).items() if k >= 3}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n)


@pytest.mark.parametrize("cell, leaf", [(20_000, 16), (10, 2)])
def test_variants_equal_all_pairs(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_POINTS", leaf)
    rng = random.Random(7)
    words = ["".join(rng.choices("abÉé", k=rng.choice([4, 5, 6, 7, 8]))) for _ in range(120)] + ["Straße", "strase", "z" * 3_000, "z" * 3_001]
    texts = [None, "", " 12 - "] + [" ".join(w for w in rng.choices(words, k=40) for _ in range(rng.choice([1, 1, 2]))) for _ in range(60)]
    # Forms that follow each other, each twice as frequent as the one before.
    texts += ["planet " * 3 + "planets, " * 6 + "planetss\n" * 12 + "planetsss " * 24]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = spelling.variants(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, found)) == expected(texts)


def test_empty_table(spark):
    found = spelling.variants(spark.createDataFrame([], DOCS))
    assert found.count() == 0 and found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
