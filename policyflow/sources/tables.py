"""Reading the feed and the stored tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.specs import FEED_SCHEMA, TABLE_SCHEMAS, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed: file_name, received_at and the 27 data columns as text."""
    return conform(spark.read.parquet(table_path(folder, "policy_feed")), FEED_SCHEMA)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, columns bound by name to its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six stored tables by name."""
    return {t: read_table(spark, folder, t) for t in TABLES}


def empty_table(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame with `schema`, built on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Six empty tables with the declared schemas."""
    return {t: empty_table(spark, TABLE_SCHEMAS[t]) for t in TABLES}


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table as `<folder>/<name>.parquet`; the folder must be new."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(folder, name))
