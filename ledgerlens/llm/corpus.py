"""What the corpus operators share: reading tables, label folds and bounded training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of rows that Python functions get at once, and most rows that Spark sends them at once.
SLICE_BYTES, BATCH_ROWS = 2 * 1024 * 1024, 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def drawn(key: Column, share: float) -> Column:
    """Whether a row is in a sample of that share, by a hash of its key.

    The whole hash is compared with a bound, so a small share of very many rows doesn't round to none.
    """
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(key.cast("string")) < F.lit(int(share * 2**64) - 2**63)


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled documents at most: ``doc_id``, ``text``, ``label``, ``turn``.

    Rows are drawn by a hash of their id among those outside the held-out fold whose label is
    known, so a run repeated on the same tables learns from the same rows.  ``turn`` is that
    hash and gives them an order unrelated to their ids.
    """
    known = (labels.select(F.col("doc_id"), F.col(target).cast("int").alias("label"),
                           F.xxhash64(F.col("doc_id").cast("string")).alias("turn"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id"))))
    share = min(1.0, max_rows / max(1, known.count()))
    return docs.select("doc_id", "text").join(known.where(drawn(F.col("doc_id"), share)), "doc_id")


def send_few_rows(spark: SparkSession) -> None:
    """Let Spark pass texts to Python functions in small batches, as both sides hold a batch in memory.

    This lowers a setting of the session and leaves it so, because plans read it only when they run.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def in_slices(rows: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Like ``mapInPandas``, but in frames of a few megabytes, so that long texts fit in a task's memory."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for b in batches:
            step = max(1, b.num_rows * SLICE_BYTES // max(1, b.nbytes))
            for at in range(0, b.num_rows, step):
                yield b.slice(at, step).to_pandas()

    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in run(frames(batches)):
            yield pa.RecordBatch.from_pandas(frame, schema=kinds, preserve_index=False)

    send_few_rows(rows.sparkSession)
    return rows.mapInArrow(convert, schema)
