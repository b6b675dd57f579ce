"""Shards of bounded size by extendible hashing.

A row's shard is named by the leading bits of its key's hash, as few as make the shard fit: only
a shard that is too large is split, on its next bit.  The directory is worked out from sizes by
hash prefix, not from rows; prefixes that are still too large are then looked at with more bits.

Keys keep their shard when the job runs again on the same rows.  The hash's last bits come from a
row's place in the input instead of its key, so that rows under one key can be split as well; a
null key is a key like any other.  A row that is itself over the limit gets a shard alone.  Null and empty texts have no size.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read_table

#: Most bytes of text in a shard.
SHARD_BYTES = 64 * 1024 * 1024
#: Bits of the hash that tell keys apart; the remaining ones tell rows of one key apart.
KEY_BITS = 40
#: More bits that each look at the sizes takes in.
MORE_BITS = 7


def prefix(bits: Column, depth: Column | int) -> Column:
    """The leading ``depth`` bits as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(bits), 64, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def with_bits(rows: DataFrame) -> DataFrame:
    """The rows with the hash ``bits``, stored once, as the place of a row may differ between runs."""
    low = 64 - KEY_BITS
    of_key = F.shiftleft(F.shiftright(F.xxhash64(F.col("key").cast("string")), low), low)
    of_row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), KEY_BITS)
    return rows.withColumn("bits", of_key.bitwiseOR(of_row)).checkpoint()


def directory(sized: DataFrame, limit: int) -> DataFrame:
    """``shard``, ``shard_bytes`` and ``shard_rows`` of every shard, from rows with ``bits`` and ``size``.

    A shard's name has one character for each bit that it needed.
    """
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    seen, depth, shards = 0, min(64, max(0, ceil(log2(max(1, total / limit)))) + MORE_BITS), None
    left = sized
    while True:
        cells = left.groupBy(prefix(F.col("bits"), depth).alias("cell")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("n"))
        by_prefix = (cells.select("*", F.explode(F.sequence(F.lit(seen), F.lit(depth))).alias("d"))
                     .groupBy(F.expr("substring(cell, 1, d)").alias("shard"))
                     .agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows")).checkpoint())
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.length("shard") == 64)
        ends = by_prefix.where(fits)
        parents = by_prefix.where(~fits).select(F.col("shard").alias("parent"))
        # A prefix is a shard if it fits and the prefix one bit shorter doesn't.
        own = ends.join(parents, F.expr("substring(shard, 1, length(shard) - 1)") == F.col("parent"), "left_semi")
        own = own.unionByName(ends.where(F.length("shard") == 0)) if not seen else own
        shards = own if shards is None else shards.unionByName(own)
        large = by_prefix.where(~fits & (F.length("shard") == depth)).select(F.col("shard").alias("cell"))
        if depth == 64 or large.isEmpty():
            return shards
        left = left.withColumn("cell", prefix(F.col("bits"), depth)).join(large, "cell", "left_semi").drop("cell")
        seen, depth = depth, min(64, depth + MORE_BITS)


def assign(rows: DataFrame, key: str, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """The rows with ``shard``, ``shard_bytes`` and ``shard_rows``, which replace columns of these names."""
    kept = [c for c in rows.columns if c not in ("shard", "shard_bytes", "shard_rows")]
    sized = with_bits(rows.select(F.struct(*kept).alias("row"), F.col(key).alias("key"),
                                  F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size")))
    shards = directory(sized.select("bits", "size"), limit).checkpoint()
    depths = [r[0] for r in shards.select(F.length("shard")).distinct().collect()]  # 65 at most
    names = F.explode(F.array(*[prefix(F.col("bits"), d) for d in sorted(depths)])) if depths else F.lit("")
    return sized.withColumn("shard", names).join(shards, "shard").select(
        "row.*", "shard", "shard_bytes", "shard_rows")


def write_shards(rows: DataFrame, key: str, size: str, path: str, limit: int = SHARD_BYTES) -> None:
    """Write each shard's rows into its own folder below ``path``, which must not exist yet."""
    dealt = assign(rows, key, size, limit)
    dealt.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, with the shard's bytes of text and its number of documents."""
    docs = read_table(spark, sf_dir, "documents")
    return assign(docs.select("doc_id", F.octet_length("text").alias("n_bytes")), "doc_id", "n_bytes")
