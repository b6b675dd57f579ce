"""Reading the raw sources under their declared schemas.

A source is read with the types stored in its files and then checked against the declared
schema: a missing column or a column of another type stops the job, so nothing is ever
silently cast or filled with NULLs.  Only the declared columns are selected, which lets the
Parquet scan prune everything else.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.sources.schemas import FX_RATES, SOURCES, SPEND_CSV


class SchemaMismatch(ValueError):
    """A source does not carry a declared column under its declared type."""


def validate_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Check ``df`` against ``declared`` and return the declared columns in declared order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"source {name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def source_path(location: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(location, f"{name}.{fmt}")


def read_source(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan one of the four named sources from ``location`` and validate it.

    ``location`` is a folder holding ``<name>.parquet``, or a catalog database when
    ``fmt`` is ``"table"``.  Spend may also carry exact amounts, as the load of its CSV export
    stores them.
    """
    if fmt == "table":
        df = spark.table(f"{location}.{name}" if location else name)
    else:
        df = spark.read.format(fmt).load(source_path(location, name, fmt))
    exact_spend = name == "marketing_spend" and SPEND_CSV["amount_spent"].dataType in [
        f.dataType for f in df.schema if f.name == "amount_spent"]
    return validate_schema(df, SPEND_CSV if exact_spend else SOURCES[name], name)


def read_rates(spark: SparkSession, location: str) -> DataFrame:
    """Exchange rates into the reporting currency from a folder holding ``fx_rates.parquet``."""
    return validate_schema(spark.read.parquet(source_path(location, "fx_rates")), FX_RATES, "fx_rates")


def read_jdbc_source(spark: SparkSession, name: str, url: str, table: str | None = None,
                     properties: dict[str, str] | None = None, partition_column: str | None = None,
                     lower_bound: int | None = None, upper_bound: int | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Read one of the four sources from a database over JDBC and validate it.

    Timestamps without zone are read as such.  Give ``partition_column`` with bounds and a
    partition count to read in parallel ranges rather than through one connection.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    if partition_column:
        df = reader.jdbc(url, table or name, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=partitions, properties=properties or {})
    else:
        df = reader.jdbc(url, table or name, properties=properties or {})
    return validate_schema(df, SOURCES[name], name)


@dataclass(frozen=True)
class Sources:
    """The four raw inputs of the warehouse."""

    users: DataFrame
    events: DataFrame
    transactions: DataFrame
    spend: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "app_users": self.users,
            "app_events": self.events,
            "wallet_txns": self.transactions,
            "marketing_spend": self.spend,
        }


def load_sources(spark: SparkSession, location: str, fmt: str = "parquet") -> Sources:
    """Read and validate all four sources from one folder (or catalog database)."""
    return Sources(
        users=read_source(spark, "app_users", location, fmt),
        events=read_source(spark, "app_events", location, fmt),
        transactions=read_source(spark, "wallet_txns", location, fmt),
        spend=read_source(spark, "marketing_spend", location, fmt),
    )


def load_csv(spark: SparkSession, path: str, schema: T.StructType = SPEND_CSV) -> DataFrame:
    """Read a headed, comma-separated export under a declared schema, with no inference.

    Empty fields read as NULL.  A value that does not parse under its declared type fails
    the job (FAILFAST) instead of turning into NULL.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .option("nullValue", "")
            .option("emptyValue", "")
            .csv(path))
