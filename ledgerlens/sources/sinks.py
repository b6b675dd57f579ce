"""Writing models and sources: full replacement of stored tables, views, shared scratch."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def tables_dir(spark: SparkSession) -> str:
    """Where stored tables live: the folder that ``spark.ledgerlens.tables.dir`` names, else one below the
    shared checkpoint folder or the warehouse."""
    if path := spark.conf.get("spark.ledgerlens.tables.dir", None):
        return path.rstrip("/")
    path = _checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{path.rstrip('/')}/tables"


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", bucket_by: str | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Replace a stored catalog table in full (rows and schema) and return the stored table.

    Every rebuild goes to a folder of its own, so a session that finds no catalog entry for an
    earlier one can rebuild the table, and results that still read the old files stay valid.  A
    clean-up job may delete folders that no table points to.

    Reading the table back cuts the lineage: later models scan the stored files instead of
    recomputing the plan that produced them.  With ``bucket_by`` the table is bucketed and
    sorted on that column, so later joins and aggregations on it between tables with the same
    bucket count need no shuffle; rows are first hash-partitioned the way buckets are
    assigned, so each bucket is written as one file.
    """
    spark = df.sparkSession
    folder = f"{tables_dir(spark)}/{name}/{uuid.uuid4().hex}"
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        (df.repartition(n, bucket_by).write.mode("overwrite").format(fmt).option("path", folder)
         .bucketBy(n, bucket_by).sortBy(bucket_by).saveAsTable(name))
    else:
        df.write.mode("overwrite").format(fmt).option("path", folder).option("overwriteSchema", "true").saveAsTable(name)
    return spark.table(name)


def state_dir(spark: SparkSession, name: str) -> str:
    """The one folder of a table that holds state, the same for every session."""
    return f"{tables_dir(spark)}/state/{name}"


def start_state(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Store the first contents of a table that later batches add to, replacing what it held."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet").option("path", state_dir(spark, name))
    (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(name)
    return spark.table(name)


def has_state(spark: SparkSession, name: str) -> bool:
    """Whether a state table exists.  If only its files do, as in a session with a new catalog,
    the table is registered over them and nothing is written."""
    if spark.catalog.tableExists(name):
        return True
    folder = state_dir(spark, name)
    try:
        spark.read.parquet(folder)
    except AnalysisException:  # no folder, or one without any rows yet
        return False
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")
    if _partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    return True


def _partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def append_rows(df: DataFrame, name: str) -> None:
    """Add rows to a state table, which is created if need be."""
    if has_state(df.sparkSession, name):
        df.write.mode("append").insertInto(name)
    else:
        start_state(df, name)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table in full over JDBC (rows and schema), as a bulk load does."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def materialize_table(df: DataFrame, name: str, bucket_by: str | None = None,
                      buckets: int | None = None) -> DataFrame:
    """Store a model as a table, rebuilt in full on every run."""
    return replace_table(df, name, bucket_by=bucket_by, buckets=buckets)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stand-in exports, streaming checkpoints and incremental state live below it, never on a
    machine-local folder.  A session without the setting gets one only in tests.
    """
    path = _checkpoint_dir(spark)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"
