"""Removing text that earlier documents hold, against a search of every window."""

import hashlib
import random

import numpy as np

from ledgerlens.llm import earlier_text

DOCS = "doc_id long, text string, place string"


def expected(rows: list[tuple]) -> dict:
    first: dict[bytes, int] = {}
    for i, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for j in range(len(data) - 49):
            first.setdefault(data[j: j + 50], i)
    out = []
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 49 if i is not None else 0):
            if first[data[j: j + 50]] < i:
                gone[j: j + 50] = b"\1" * 50
        kept = bytes(x for x, y in zip(data, gone, strict=True) if not y)
        spans = sum(1 for j, x in enumerate(gone) if x and not (j and gone[j - 1]))
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=str)


def rows_with_copies(seed: int, n: int) -> list[tuple]:
    """Made-up texts: random, of one letter, and with parts of others; some ids are null or repeated."""
    rng = random.Random(seed)
    rows = [(0, None, "x"), (1, "", "x"), (None, "x" * 200, "x"), (2, "short", "x"), (3, "short", "x")]
    words = ["alpha", "beta", "gé", "delta", "e", "zeta eta", "\n", "x" * 60]
    for i in range(4, n):
        kind = rng.random()
        if kind < 0.3:
            text = " ".join(rng.choices(words, k=rng.choice([5, 40, 300])))
        elif kind < 0.4:
            text = rng.choice("ab") * rng.choice([49, 50, 51, 200])
        else:
            other = rng.choice(rows[2:])[1]
            at = rng.randrange(len(other) + 1)
            text = ("".join(rng.choices("abcdefgh ", k=rng.choice([0, 3, 80]))) + other[at: at + rng.choice([49, 50, 51, 900])]
                    + "".join(rng.choices("abcdefgh", k=rng.choice([0, 5]))))
        rows.append((i if rng.random() < 0.95 else i - 1, text, "x"))
    return rows


def test_removed_text_equals_a_full_search(spark, monkeypatch):
    rows = rows_with_copies(3, 250)
    for batch in (60_000, 20):
        monkeypatch.setattr(earlier_text, "BATCH", batch)
        found = earlier_text.remove_earlier_text(spark.createDataFrame(rows, DOCS)).collect()
        assert sorted(((*r[:-1], bytes(r[-1])) for r in found), key=str) == expected(rows)


def test_text_longer_than_a_piece(spark):
    rng = np.random.default_rng(1)
    long = bytes(rng.integers(97, 123, 1_300_000).astype(np.uint8)).decode()
    rows = [(1, long, "x"), (2, "0" + long[:700_000] + "1" + long[700_000:] + "2", "x")]
    found = {r.doc_id: r for r in earlier_text.remove_earlier_text(spark.createDataFrame(rows, DOCS)).collect()}
    assert (found[1].n_removed, found[2].n_removed, found[2].n_spans, bytes(found[2].data)) == (0, len(long), 2, b"012")


def test_empty_table(spark):
    found = earlier_text.remove_earlier_text(spark.createDataFrame([], DOCS))
    assert found.count() == 0 and found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "data"]
