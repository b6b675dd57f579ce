"""Near-duplicate documents: an exact Jaccard join on word shingles, with signature trees.

Two documents link when the shingles they share are at least a given percentage of all that either
has.  In any fixed order of shingles, here by hash, two such documents share many of the first ones.
So documents are first told apart from those that can have no partner, as too few of their first
shingles occur elsewhere, and the others fall into groups that share first shingles.

Within a group, blocks of documents are joined by signature trees.  A node holds the OR of its
documents' shingle bitmaps and their range of sizes; two trees are walked together, and a pair of
nodes is left as soon as its sizes, or the bits that both have, allow no link below.  The pairs of
documents that remain are compared in full, unless known links already connect them.  Large groups
are cut into blocks of like size, each pair of which is a task of its own; copies count as one
document.

ASCII letters are lower-cased; words are runs of anything but ASCII white space.  A document with
fewer words than a shingle has its whole sequence as the only shingle.  Null and empty texts have
none and link with nothing.  Shingles and sets of them are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.corpus import in_slices, read_table
from ledgerlens.llm.repeats import ODD, WordHashes, groups, mix, tokens

#: Documents of a block, and children of a tree's node.
BLOCK_ROWS, FANOUT = 384, 8
#: Most ids that are sent to every task to pick documents; more are shuffled.
MOST_SENT = 1_000_000
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_sets(rows: pd.DataFrame, width: int, hashes: WordHashes) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as hashes, in ascending order."""
    for part in groups(rows):
        names, sizes = tokens(part["text"].str.translate(UPPER), hashes)
        end = 0
        for n in sizes:
            words, end = names[end: end + n], end + n
            k = min(width, n)
            if not k:
                yield words
                continue
            h = np.full(n - k + 1, k, np.uint64)
            for i in range(k):
                h = mix(h * ODD + words[i: n - k + 1 + i])
            yield np.unique(h)


def least_overlap(n: Column | int, percent: int) -> Column | int:
    """Shingles that a document of ``n`` shares with each partner at least."""
    return F.ceil(n * percent / 100) if isinstance(n, Column) else -(-n * percent // 100)


def spare(n: int) -> int:
    """How many of the first shingles two partners share at least; the smaller one's ``n`` counts."""
    return 1 + n // 10


def sketch(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document its number of shingles, the set's own hash and the first shingles."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            out = []
            for s in shingle_sets(b, width, hashes):
                n = len(s)
                own = int(mix(np.array([mix(s + ODD).sum() + np.uint64(n)], np.uint64)).view(np.int64)[0]) if n else None
                out.append((n, own, s[: n - least_overlap(n, percent) + spare(n)].view(np.int64)))
            sets = pd.DataFrame(out, index=b.index, columns=["n_shingles", "set", "first"])
            yield pd.DataFrame({"doc_id": b["doc_id"]}).join(sets.astype({"set": "Int64"}))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(in_slices, run, f"doc_id {kind}, n_shingles long, set long, first array<long>")


def possible_partners(sketches: DataFrame, percent: int) -> DataFrame:
    """Sets (``set``, ``doc_id`` of one document that has it) that may link with another set."""
    first = sketches.select("set", F.explode("first").alias("shingle"))
    alone = (first.groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("other"))
             .where("set = other").groupBy("set").agg(F.count("*").alias("n_alone")))
    sets = sketches.where("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first(F.size("first")).alias("n_first"))
    smallest = least_overlap(F.col("n"), percent)
    enough = F.col("n_first") - F.coalesce("n_alone", F.lit(0)) >= 1 + F.floor(smallest / 10)
    return sets.join(alone, "set", "left").where(enough).select("set", "doc_id", "n")


def small_or_shuffled(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def group_sets(sketches: DataFrame, partners: DataFrame, percent: int) -> DataFrame:
    """``node`` (a set) and ``component`` (its group) of sets that share one of their telling shingles.

    Of the first shingles, partners share so many that all but that number less one suffice, in
    whatever order.  The rarest are taken, so that passages which many texts hold join few groups.
    """
    first = (sketches.join(small_or_shuffled(partners), ["set", "doc_id"])
             .select("set", (F.size("first") - F.floor(least_overlap(F.col("n"), percent) / 10)).cast("int").alias("enough"),
                     F.size("first").alias("n_first"), F.explode("first").alias("shingle"))).checkpoint()
    shared = first.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    ranked = (first.join(shared, "shingle").groupBy("set", "enough", "n_first")
              .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common")))
    left = F.col("enough") - (F.col("n_first") - F.size("common"))  # those that occur once come first
    telling = ranked.select("set", F.explode(F.slice("common", F.lit(1), F.greatest(left, F.lit(0)))["shingle"]).alias("shingle")).checkpoint()
    centres = telling.groupBy("shingle").agg(F.min("set").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    return components(telling.join(centres, "shingle").select(F.col("set").alias("a"), F.col("centre").alias("b")))


class Tree:
    """Signature tree over a block: per level, bitmaps, least and most shingles, and hidden ones.

    Several shingles may share a bit; ``hidden`` is how many more a document has than bits.
    """

    def __init__(self, sets: list[np.ndarray], bits: int):
        n = np.array([len(s) for s in sets])
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, s in zip(maps, sets, strict=True):
            at = (s % np.uint64(bits)).astype(np.int64)
            np.bitwise_or.at(row, at >> 3, (1 << (at & 7)).astype(np.uint8))
        maps = maps.view(np.uint64)
        self.levels = [(maps, n, n, n - np.bitwise_count(maps).sum(axis=1))]
        while len(self.levels[-1][0]) > 1:
            maps, least, most, hidden = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(least, at),
                                np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))

    def at(self, height: int) -> tuple[np.ndarray, ...]:
        return self.levels[min(height, len(self.levels) - 1)]


def may_link(x: tuple[np.ndarray, ...], y: tuple[np.ndarray, ...], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether nodes ``a`` of one level and ``b`` of another may have documents below that link."""
    sizes = (x[2][a] * 100 >= y[1][b] * percent) & (y[2][b] * 100 >= x[1][a] * percent)
    a, b = a[sizes], b[sizes]
    shared = np.concatenate([np.bitwise_count(x[0][a[i: i + 2048]] & y[0][b[i: i + 2048]]).sum(axis=1, dtype=np.int64)
                             for i in range(0, len(a), 2048)] or [np.zeros(0, np.int64)])
    most = shared + np.minimum(x[3][a], y[3][b])
    out = np.zeros(len(sizes), bool)
    out[np.flatnonzero(sizes)] = most * (100 + percent) >= percent * (x[1][a] + y[1][b])
    return out


def close_pairs(left: Tree, right: Tree, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents that the walk down both trees doesn't rule out."""
    a = b = np.zeros(1, np.int64)
    for height in range(max(len(left.levels), len(right.levels)) - 1, -1, -1):
        near = may_link(left.at(height), right.at(height), a, b, percent)
        a, b = a[near], b[near]
        if height:
            a, b = below(left, height, a, b)
            b, a = below(right, height, b, a)
    return a, b


def below(tree: Tree, height: int, nodes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes' children, each with what stood beside its parent; lower trees wait."""
    if height >= len(tree.levels):
        return nodes, others
    children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    real = children < len(tree.levels[height - 1][0])
    return children[real], np.repeat(others, FANOUT)[real]


def links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect a task's documents as all their links would: a star for each component."""
    block = block.sort_values(["own", "n", "set"])
    sets = [np.asarray(s, np.int64).view(np.uint64) for s in block["shingles"]]
    names, own = block["set"].to_numpy(), block["own"].to_numpy()
    bits = min(1 << 16, max(1 << 10, 1 << int(4 * max(map(len, sets)) - 1).bit_length()))
    cut = int(np.searchsorted(own, own[0], side="right"))
    if cut == len(sets):
        if block["pair"].iloc[0]:  # the other block of this pair is empty
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        tree = Tree(sets, bits)
        a, b = close_pairs(tree, tree, percent)
        a, b = a[a < b], b[a < b]
    else:
        a, b = close_pairs(Tree(sets[:cut], bits), Tree(sets[cut:], bits), percent)
        b = b + cut
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        x, y = find(i), find(j)
        if x != y:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if shared * 100 >= percent * (len(sets[i]) + len(sets[j]) - shared):
                root[max(x, y)] = min(x, y)
    ends = [(i, find(i)) for i in range(len(sets))]
    return pd.DataFrame([(names[i], names[r]) for i, r in ends if i != r], columns=["a", "b"]).astype("int64")


def block_pairs(near: DataFrame, percent: int) -> DataFrame:
    """Each set's tasks: ``component``, ``low`` and ``high`` (blocks), ``own`` block and whether they differ.

    A group that exceeds a block is dealt by size, in steps so wide that links span at most two, and
    each step into blocks; a task joins two blocks of the same or of neighbouring steps.
    """
    total = near.groupBy("component").agg(F.count("*").alias("total")).where(F.col("total") > BLOCK_ROWS).checkpoint()
    step = F.floor(F.log("n") / (log(100 / percent) * 1.000001)).cast("int")
    dealt = (near.join(small_or_shuffled(total), "component", "left")
             .withColumn("step", F.when(F.col("total").isNull(), 0).otherwise(step)))
    cells = dealt.groupBy("component", "step").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).checkpoint()
    beside = cells.select("component", F.col("step").alias("other_step"), F.col("blocks").alias("other_blocks"),
                          F.explode(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1)).alias("step"))
    own = F.concat_ws(":", "step", F.pmod(F.xxhash64("set"), F.col("blocks")))
    return (dealt.join(small_or_shuffled(cells), ["component", "step"]).join(small_or_shuffled(beside), ["component", "step"])
            .select("set", "n", "component", own.alias("own"), "other_step",
                    F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("other_block"))
            .withColumn("other", F.concat_ws(":", "other_step", "other_block"))
            .select("set", "n", "component", "own", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), (F.col("own") != F.col("other")).alias("pair")))


def join_groups(docs: DataFrame, partners: DataFrame, grouped: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets (``a``, ``b``), from the texts of one document for each set."""
    near = partners.join(grouped.withColumnRenamed("node", "set"), "set").checkpoint()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            yield pd.DataFrame({"set": b["set"], "shingles": [s.view(np.int64) for s in shingle_sets(b, width, hashes)]})

    sets = (docs.select("doc_id", "text").join(small_or_shuffled(near.select("doc_id", "set")), "doc_id")
            .select("set", "text").transform(in_slices, run, "set long, shingles array<long>"))
    return (sets.join(block_pairs(near, percent), "set").groupBy("component", "low", "high")
            .applyInPandas(lambda b: links(b, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach from a document."""
    sketches = sketch(docs, width, percent).checkpoint()
    partners = possible_partners(sketches, percent).checkpoint()
    grouped = group_sets(sketches, partners, percent)
    linked = components(join_groups(docs, partners, grouped, width, percent))
    ids = sketches.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("least"))
    merged = ids.join(linked.withColumnRenamed("node", "set"), "set").select("set", "component", "least").checkpoint()
    least = merged.groupBy("component").agg(F.min("least").alias("joined"))
    named = (ids.join(merged.join(small_or_shuffled(least), "component").select("set", "joined"), "set", "left")
             .select("set", F.coalesce("joined", "least").alias("least")).checkpoint())
    return sketches.join(named, "set", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def surplus(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ids of all but the first document of each near-duplicate group."""
    found = near_duplicates(docs, width, percent).where("doc_id > component_id").select("doc_id").checkpoint()
    return small_or_shuffled(found)


def one_of_each(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, with all its columns.

    Documents without an id are kept.  Where an id has several texts, each is a document of its own.
    """
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.join(surplus(known, width, percent), "doc_id", "left_anti")
    # The search needs one id for each text; numbers in the order of the ids serve as such.
    own = ["doc_id", "_text_hash"]
    texts = known.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(own)
    numbers = texts.select(own).orderBy(own).withColumn("_number", F.monotonically_increasing_id()).checkpoint()
    numbered = texts.join(small_or_shuffled(numbers), own)
    gone = surplus(numbered.select(F.col("_number").alias("doc_id"), "text"), width, percent)
    kept = numbered.join(gone.withColumnRenamed("doc_id", "_number"), "_number", "left_anti")
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85 percent of them shared."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=4, percent=85)
