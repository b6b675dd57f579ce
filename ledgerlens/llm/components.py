"""Connected components of a graph given by its links, in Spark rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most links whose smallest neighbours are sent to every task; more are shuffled.
MOST_SENT = 500_000


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has a link to another.

    ``links`` has the columns ``a`` and ``b``, whole numbers.  Each round links every node's larger
    neighbours to its smallest one, then every node and its smaller neighbours likewise, until only
    stars around the smallest nodes are left.  Links are stored in the shared folder after a round.
    """
    def beside_least(pairs: DataFrame, n: int) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(F.broadcast(least) if n <= MOST_SENT else least, "a")

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()) != before:
        before, n = state, 2 * state[0]
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (beside_least(both, n).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
                 .distinct())
        small = beside_least(large, n)
        links = (small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
                 .select("x.*").where("a != b").distinct().checkpoint())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
