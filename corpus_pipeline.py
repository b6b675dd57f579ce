"""Preparing a text corpus for training: from raw documents to token ids.

Toxic documents go, then all but one of each group of near duplicates, then documents that hold
benchmark passages.  Secrets in the rest are masked, and the texts are encoded.  Each stage reads
what the one before stored in the shared folder.  Clean documents pass unchanged.

All stages take documents with null and empty texts: these are neither toxic nor duplicates, hold
nothing, and get no tokens.  Columns other than ``doc_id`` and ``text`` are kept as they are until the
last stage, except that ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, decontamination, secret_scan, shingle_join, toxicity
from ledgerlens.llm.corpus import labelled_sample, read_table
from ledgerlens.sources.sinks import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    weights = toxicity.fit(labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", toxicity.MAX_TRAINING_ROWS))
    return toxicity.without_toxic(docs, weights)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shingle_join.one_of_each(docs, width=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_overlaps(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    masked = secret_scan.redact(docs, secret_scan.train_on(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_bpe.encode(docs, byte_bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
