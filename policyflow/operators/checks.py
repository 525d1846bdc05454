"""Integrity checks of the stored tables.

Parquet does not enforce NOT NULL, primary or foreign keys, so these jobs
return the violations instead.  Each check is one aggregation or one anti
join per table; the summary is a union of one-row aggregates, never a scan of
violation rows on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.sources.tables import read_tables
from policyflow.specs import FOREIGN_KEYS, MATCH_KEYS, REQUIRED_COLUMNS, TABLES


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_rows) for every required column, zeros included."""
    parts = []
    for t in TABLES:
        cols = REQUIRED_COLUMNS[t]
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
        parts.append(counts.select(F.lit(t).alias("table_name"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts)


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, key_value, rows) for ids and match keys found twice or more."""
    parts = []
    for t in TABLES:
        for col in ("id",) + ((MATCH_KEYS[t],) if t in MATCH_KEYS else ()):
            parts.append(
                tables[t].groupBy(col).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)
                .select(F.lit(t).alias("table_name"), F.lit(col).alias("column_name"),
                        F.col(col).cast("string").alias("key_value"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, id, missing_value) for non-NULL references without a parent."""
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        parent_ids = tables[parent].select(F.col("id").alias("_pid"))
        rows = tables[child].filter(F.col(col).isNotNull())
        parts.append(
            rows.join(parent_ids, rows[col] == parent_ids["_pid"], "left_anti")
            .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "id",
                    F.col(col).alias("missing_value")))
    return reduce(DataFrame.unionByName, parts)


def integrity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check, violations): offending rows per table and check, zeros included."""
    parts = []
    for t in TABLES:
        df = tables[t]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[t]])
        parts.append(df.agg(F.count_if(any_null).alias("violations"))
                     .select(F.lit(t).alias("table_name"), F.lit("not_null").alias("check"), "violations"))
        keys = [("unique_id", "id")] + ([("unique_key", MATCH_KEYS[t])] if t in MATCH_KEYS else [])
        for check, col in keys:
            dup = df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
            parts.append(dup.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
                         .select(F.lit(t).alias("table_name"), F.lit(check).alias("check"), "violations"))
    for child in ("policies", "payments", "claims", "premium"):
        df = tables[child]
        orphan_flags = []
        for c, col, parent in FOREIGN_KEYS:
            if c != child:
                continue
            parent_ids = tables[parent].select(F.col("id").alias(f"_p_{col}")).distinct()
            df = df.join(parent_ids, df[col] == parent_ids[f"_p_{col}"], "left")
            orphan_flags.append(F.col(col).isNotNull() & F.col(f"_p_{col}").isNull())
        flag = reduce(lambda a, b: a | b, orphan_flags)
        parts.append(df.agg(F.count_if(flag).alias("violations"))
                     .select(F.lit(child).alias("table_name"), F.lit("foreign_key").alias("check"),
                             "violations"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "check", F.col("violations").cast("bigint"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required columns of the six stored tables."""
    return null_counts(read_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and match keys that occur more than once."""
    return repeated_keys(read_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose reference points to no parent row."""
    return orphan_references(read_tables(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary of all integrity checks, so a load can refuse to write on any violation."""
    return integrity_summary(read_tables(spark, data_dir))
