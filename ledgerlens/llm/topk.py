"""Exact top-k search by inner product, term at a time.

Vectors are kept in blocks.  In each block every dimension has a posting list: the rows where it
is not zero, and its weights there.  A query adds the postings of its own dimensions, each times
its weight, into one array of scores, from which the best rows are picked; the best of all blocks
are then merged.  Every query meets every block, so nothing is missed, and no pair is a row.

Vectors that are null, or hold a null or a number that is not finite, take no part.  Vectors may
differ in length: what a shorter one lacks counts as zero.  An empty vector scores zero.

A row that is there several times counts once, as a query and as a result.  An id should have one
vector; of an id with different ones, each is a result of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read_table

#: Rows of a block of candidates, and of a group of queries that meets it at once.
BLOCK_ROWS, QUERY_ROWS = 4096, 2048


def quantised(vector: Column) -> Column:
    """Each component x as floor(256 x); null for a vector that takes no part."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def matrix(vectors: pd.Series) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def once(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows without repeated ones."""
    vectors = [np.asarray(v, np.int64).tobytes() for v in rows["vector"]]
    return rows[~pd.DataFrame({"vec_id": rows["vec_id"].to_numpy(), "vector": vectors}).duplicated().to_numpy()]


def best_rows(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block for each query, without the query's own; ties go to smaller ids."""
    ids, terms = block["vec_id"].to_numpy(), np.ascontiguousarray(matrix(block["vector"]).T)
    postings = []
    for weights in terms:
        rows = np.flatnonzero(weights)
        postings.append((slice(None), weights) if len(rows) == len(ids) else (rows, weights[rows]))
    found = []
    for query, vector in zip(queries["vec_id"], matrix(queries["vector"]), strict=True):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(vector[: len(postings)]):
            rows, weights = postings[term]
            scores[rows] += vector[term] * weights
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            bar = np.partition(scores[others], -k)[-k]
            others = others[scores[others] >= bar]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(found)


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers, none null).
    """
    vectors, queries = (x.select("vec_id", "vector").where("vec_id is not null and vector is not null") for x in (vectors, queries))
    blocks, groups = -(-vectors.count() // BLOCK_ROWS) or 1, -(-queries.count() // QUERY_ROWS) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    def run(q: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if q.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        # Copies have the same id, so they are in the same group and block.
        return best_rows(once(q), once(block), k)

    near = (dealt(queries, "part", groups, "block", blocks).groupBy("part", "block")
            .cogroup(dealt(vectors, "block", blocks, "part", groups).groupBy("part", "block"))
            .applyInPandas(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products of every 50th embedding with all others."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return search(vectors, vectors.where("vec_id % 50 = 0"), k=5)
