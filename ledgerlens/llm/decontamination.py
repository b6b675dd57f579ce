"""Benchmark passages in training texts, found by spaced seeds even where words were changed.

A seed looks at ten words in a row but hashes only the seven that its mask marks, so two passages
share a seed although a word that the mask skips differs; three masks skip different words.  Where
a document and a benchmark item share a seed, they are laid side by side and compared word by word.
They overlap if any stretch of ten words or more has at least four fifths of its words equal, however
little of the item that is and whatever stands before, between or after.

Words are runs of letters and digits, compared in lower case.  Null and empty texts have none.
Benchmark items of fewer than ten words are too short to tell a copy from chance and match
nothing.  Documents and items are told apart by id and text: those without an id, or with one that
other texts have too, are each compared and reported, with the id they have.  A document or item
that is in the input twice gets the same rows as if it was there once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read_table

MASKS = ("1110110101", "1101011011", "1011101110")
SPAN = 10
#: At least so many of so many words of an overlap are equal.
EQUAL, OF = 4, 5
#: Most bytes of benchmark text whose seeds are sent to every task, and most pairs of texts that
#: share seeds; more are shuffled.
MOST_SENT_BYTES, MOST_SENT_PAIRS = 8 * 1024 * 1024, 200_000


def words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def seeds(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``at`` (place of the first word, from 0) and ``seed`` of every place and mask."""
    places = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    placed = texts.select(key, "words", F.explode(places).alias("at"))
    hashes = [F.xxhash64(F.lit(m), *[F.get("words", F.col("at") + i) for i, used in enumerate(mask) if used == "1"])
              for m, mask in enumerate(MASKS)]
    return placed.select(key, "at", F.explode(F.array(*hashes)).alias("seed"))


def longest_stretch(same: Column) -> Column:
    """``n_equal``, ``less_words`` and ``less_start`` (both negative) of the overlap with most equal words.

    ``same`` has the places of equal words in order; an overlap starts and ends with one.  That from
    the a-th to the b-th has enough of them if OF * a - EQUAL * place of a is at most that of b, plus
    OF - EQUAL.  So all are sorted by it, once as first and once as last words, and the longest
    overlap up to a last word starts at the earliest of the first words before it.
    """
    def ends(last: int) -> Column:
        return F.transform(same, lambda place, k: F.struct(
            (OF * k - EQUAL * place + last * (OF - EQUAL)).alias("order"), F.lit(last).alias("last"), k.alias("k"), place.alias("place")))

    def step(found: Column, end: Column) -> Column:
        start = F.get(same, found["first"])
        n_words = end["place"] - start + 1
        stretch = F.when(n_words >= SPAN, F.struct((end["k"] - found["first"] + 1).alias("n_equal"),
                                                   (-n_words).alias("less_words"), (-start).alias("less_start")))
        is_last = end["last"] == 1
        return F.struct(F.when(is_last, found["first"]).otherwise(F.least(found["first"], end["k"])).alias("first"),
                        F.when(is_last, F.greatest(found["best"], stretch)).otherwise(found["best"]).alias("best"))

    none = F.lit(None).cast("struct<n_equal: int, less_words: int, less_start: int>")
    return F.aggregate(F.array_sort(F.concat(ends(0), ends(1))), F.struct(F.size(same).alias("first"), none.alias("best")),
                       step, lambda found: found["best"])


def row_key(key: str) -> Column:
    return F.xxhash64(F.col(key), "text")


def located(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``overlaps``, with the ``row_key`` of each document as ``doc``."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    sent = F.broadcast if size <= MOST_SENT_BYTES else (lambda x: x)
    texts = docs.select(row_key("doc_id").alias("doc"), words(F.col("text")).alias("words"))
    items = benchmark.select("item_id", row_key("item_id").alias("item"), words(F.col("text")).alias("item_words")).distinct()

    item_seeds = seeds(items.withColumnRenamed("item_words", "words"), "item").withColumnRenamed("at", "item_at")
    shared = (seeds(texts, "doc").join(sent(item_seeds), "seed")
              .select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct().checkpoint())
    few = F.broadcast(shared) if shared.count() <= MOST_SENT_PAIRS else shared
    beside = (docs.select("doc_id", "text", row_key("doc_id").alias("doc")).join(few, "doc")
              .withColumn("words", words(F.col("text"))).drop("text").join(sent(items), "item"))
    start, end = F.greatest(F.col("shift"), F.lit(0)), F.least(F.size("words"), F.size("item_words") + F.col("shift"))
    same = F.filter(F.sequence(start, end - 1), lambda i: F.get("words", i) == F.get("item_words", i - F.col("shift")))
    return (beside.select("doc", "doc_id", "item", "item_id", same.alias("same"))
            .groupBy("doc", "doc_id", "item", "item_id").agg(F.max(longest_stretch(F.col("same"))).alias("best"))
            .where("best is not null")
            .select("doc", "doc_id", "item_id", (-F.col("best.less_start")).alias("start"),
                    (-F.col("best.less_words")).alias("n_words"), "best.n_equal"))


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` and ``n_words`` (in words of the document) and ``n_equal``.

    One row for each pair of a document and an item: the overlap with most equal words.
    """
    return located(docs, benchmark).drop("doc")


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    found = located(docs, benchmark).select("doc", F.col("doc_id").alias("id")).distinct().checkpoint()
    same = (row_key("doc_id") == found["doc"]) & F.col("doc_id").eqNullSafe(found["id"])
    return docs.join(F.broadcast(found) if found.count() <= MOST_SENT_PAIRS else found, same, "left_anti")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, and where."""
    return overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
