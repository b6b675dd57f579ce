"""Operators that compare documents, vectors or conversations with each other."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, preference, repeats, sharding, shingle_join, topk
from ledgerlens.llm.components import components

DOCS = "doc_id long, text string, row string"


def texts(seed: int, n: int) -> list[tuple]:
    """Random texts, near copies, exact copies and texts of few different words; null and empty ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", " \n ", "one", "one", "a b c"]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4 or len(rows) < 9:
            rows.append(" ".join(rng.choices(words, k=rng.choice([3, 34, 35, 36, 90, 250]))))
        elif kind < 0.6:
            rows.append(" ".join(rng.choices(["x", "Y"], k=rng.choice([20, 60]))))
        else:
            old = (rng.choice(rows[6:]) or "").split()
            for _ in range(rng.choice([0, 1, 2, 6])):
                if old:
                    old[rng.randrange(len(old))] = rng.choice(words)
            rows.append("\t".join(old[rng.choice([0, 0, 3]):]))
    return [(i, t, "x") for i, t in enumerate(rows)]


def test_repeats_equal_a_full_count(spark):
    rows = texts(1, 150)
    split = {i: (t or "").split() for i, t, _ in rows}
    count = Counter(tuple(w[j: j + 35]) for w in split.values() for j in range(len(w) - 34))
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(rows)
    for i, w in split.items():
        gone = {k for j in range(len(w) - 34) if count[tuple(w[j: j + 35])] > 1 for k in range(j, j + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].text) == (len(w), len(gone), kept)
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def shingles(text: str | None, k: int) -> frozenset:
    w = (text or "").lower().split()
    return frozenset(tuple(w[j: j + k]) for j in range(max(1, len(w) - k + 1))) if w else frozenset()


def expected_components(rows: list[tuple], k: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, k) for i, t, _ in rows}
    own = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and own[a] != own[b]:
                    own[a] = own[b] = min(own[a], own[b])
                    changed = True
    return own


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rows = texts(2, 120)
    for block, k, percent in ((128, 4, 85), (4, 5, 80)):
        monkeypatch.setattr(shingle_join, "BLOCK_ROWS", block)
        found = shingle_join.near_duplicates(spark.createDataFrame(rows, DOCS), k, percent).collect()
        assert {r.doc_id: r.component_id for r in found} == expected_components(rows, k, percent)
        assert all(r.n_shingles == len(shingles(rows[r.doc_id][1], k)) for r in found)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, "other words altogether here now", "x"), (3, "same id", "x"),
            (None, None, "x"), (4, None, "x"), (5, "", "x")]
    kept = shingle_join.one_of_each(spark.createDataFrame(rows, DOCS), 5, 80)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "3", "4", "5", "None"]
    assert set(kept.columns) == {"doc_id", "text", "row"}


def test_each_text_of_a_repeated_id_stands_for_itself(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "copy"), (2, "quite other words are in here", "x"), (2, "quite other words are in here", "x"),
            (3, "Quite other words are in here", "copy"), (2, None, "x")]
    kept = shingle_join.one_of_each(spark.createDataFrame(rows, DOCS), 5, 80).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[2], rows[5]])


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(40, 30), (30, 35), (7, 7), (30, 40)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 21)}, 30: 30, 35: 30, 40: 30}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_passages_with_changed_words(spark):
    rng = random.Random(4)
    words = [f"v{i}" for i in range(900)]
    item = rng.choices(words, k=40)
    changed = [w if j % 9 else "other" for j, w in enumerate(item)]
    def around(w):
        return " ".join([*rng.choices(words, k=30), *w, *rng.choices(words, k=30)])

    docs = [(1, around(item), "x"), (2, around(changed).upper(), "x"), (3, around([]), "x"), (4, around(item[:4]), "x"), (5, None, "x"), (6, "", "x")]
    benchmark = spark.createDataFrame([(7, ", ".join(item)), (8, "too short"), (9, None), (7, ", ".join(item))], "item_id long, text string")
    docs = spark.createDataFrame(docs, DOCS)
    found = {r.doc_id: r for r in decontamination.overlaps(docs, benchmark).collect()}
    assert set(found) == {1, 2} and {r.item_id for r in found.values()} == {7}
    assert (found[1].start, found[1].n_words, found[1].n_equal) == (30, 40, 40)
    assert {r.doc_id for r in decontamination.without_overlaps(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.overlaps(docs, benchmark.limit(0)).count() == 0


def test_parts_of_benchmark_items(spark):
    item, other = [f"v{i}" for i in range(100)], [f"o{i}" for i in range(200)]
    parts = {1: item[40:53], 2: item[40:60], 3: item[:10], 4: item[90:], 5: item[40:49]}
    docs = [(i, " ".join([*other[:30], *part, *other[30:60]]), "x") for i, part in parts.items()]
    found = decontamination.overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: (r.start, r.n_words, r.n_equal) for r in found.collect()} == {i: (30, n, n) for i, n in ((1, 13), (2, 20), (3, 10), (4, 10))}


def test_benchmark_passages_with_other_words_between(spark):
    item, other = [f"v{i}" for i in range(100)], [f"o{i}" for i in range(60)]
    docs = [(n, " ".join([*other[:5], *item[:35], *other[5: 5 + n], *item[35 + n:]]), "x") for n in (9, 12, 30)]
    found = decontamination.overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: (r.start, r.n_words, r.n_equal) for r in found.collect()} == {9: (5, 100, 91), 12: (5, 100, 88), 30: (5, 35, 35)}


def test_benchmark_passages_without_ids(spark):
    item, other = " ".join(f"v{i}" for i in range(40)), " ".join(f"o{i}" for i in range(40))
    docs = spark.createDataFrame([(None, item, "x"), (None, f"a {item}", "x"), (None, other, "y"), (None, None, "y"), (1, item, "x"), (1, other, "y")],
                                 "doc_id long, text string, doc string")
    benchmark = spark.createDataFrame([(None, item), (None, "v0 " * 40), (2, item)], "item_id long, text string")
    found = Counter((r.doc_id, r.item_id, r.start) for r in decontamination.overlaps(docs, benchmark).collect())
    assert found == {(d, i, s): 1 for d, s in ((None, 0), (None, 1), (1, 0)) for i in (None, 2)}
    assert [r.doc for r in decontamination.without_overlaps(docs, benchmark).collect()] == ["y"] * 3


def test_longest_stretch_equals_all_tried(spark):
    rng = random.Random(6)
    rows = [(i, sorted(rng.sample(range(40), rng.randrange(41)))) for i in range(200)]
    found = spark.createDataFrame(rows, "i long, same array<int>").select("i", decontamination.longest_stretch(F.col("same")).alias("best")).collect()
    for i, best in found:
        same = rows[i][1]
        tried = [(b - a + 1, same[a] - same[b] - 1, -same[a]) for b in range(len(same)) for a in range(b + 1)]
        assert (best and tuple(best)) == max((t for t in tried if t[1] <= -10 and 5 * t[0] >= -4 * t[1]), default=None)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(60)]
    rows += [(60, None), (61, [1.0, None]), (62, [math.inf]), (63, [math.nan]), (64, []), (65, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", topk.quantised(F.col("embedding")).alias("vector"), F.lit("x").alias("block"))
    found = topk.search(vectors, vectors.where("vec_id % 5 = 0"), 5).collect()
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if i not in (60, 61, 62, 63)}
    for q in (i for i in usable if i % 5 == 0):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_search_counts_repeated_rows_once(spark):
    rows = [(i, [10 - i, 1]) for i in range(8)]
    vectors = spark.createDataFrame(rows + rows[:3] * 2, "vec_id long, vector array<long>")
    found = topk.search(vectors, vectors.where("vec_id = 0"), 5).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(i, i) for i in range(1, 6)]


def test_shards_fit_their_limit(spark):
    rows = [(i, i % 90, "x") for i in range(400)] + [(7, 50, "x")] * 60 + [(900, 5000, "x"), (901, None, "x"), (None, 10, "x")]
    dealt = sharding.assign(spark.createDataFrame(rows, "doc_id long, n long, shard string"), "doc_id", "n", 1000).collect()
    assert Counter((r.doc_id, r.n) for r in dealt) == Counter((i, n) for i, n, _ in rows)
    total, count = Counter(), Counter()
    for r in dealt:
        total[r.shard] += r.n or 0
        count[r.shard] += 1
    assert all(total[r.shard] == r.shard_bytes and count[r.shard] == r.shard_rows for r in dealt)
    assert all(t <= 1000 or count[s] == 1 for s, t in total.items())
    names = sorted(total)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign(spark.createDataFrame([], "doc_id long, n long"), "doc_id", "n").count() == 0


def test_preference_texts(spark):
    # The conversations are made up for the test.
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?")]
    rows = [(1, side, k, role, text) for side in ("chosen", "rejected") for k, (role, text) in enumerate(turns)]
    rows += [(1, "chosen", 3, "assistant", "4"), (1, "rejected", 3, "assistant", "5"), (1, "rejected", 3, "assistant", "5"),
             (2, "chosen", 0, None, None), (None, "chosen", 0, "user", "lost"), (3, "other", 0, "user", "lost")]
    found = {r.pair_id: r for r in preference.preference_texts(
        spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert set(found) == {1, 2} and found[1].n_shared_turns == 3
    assert found[1].prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\n2+2?\n"
    assert [tuple(s) for s in found[1].rejected] == [("<|assistant|>\n", False), ("5\n", True)]
    assert [tuple(s) for s in found[2].chosen] == [("<|unknown|>\n", False), ("\n", False)] and found[2].rejected == []
