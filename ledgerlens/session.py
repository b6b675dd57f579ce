"""Spark session settings suited to the warehouse's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None,
              max_partition_bytes: str | None = None) -> SparkSession.Builder:
    """Settings every job relies on: adaptive execution (coalescing small shuffles, splitting
    skewed partitions, runtime broadcast of small join sides) and Parquet timestamps read
    without a zone.

    For large inputs give ``shuffle_partitions`` of about input bytes / 200 MB (adaptive
    execution coalesces the small ones) and ``max_partition_bytes`` such as ``"256m"``.
    """
    b = (builder
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
         .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        b = b.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return b
