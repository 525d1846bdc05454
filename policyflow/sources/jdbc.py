"""Relational databases over JDBC: parallel range reads and change-set write-back.

Reads split the table into `num_partitions` ranges of a numeric, date or
timestamp column, one query per range, so executors read in parallel; rows
whose column is NULL go to the first range, so every row is read exactly
once.

A change set (inserts and updates of one table, as computed by a load) is
applied in two steps: executors write it to a staging table in parallel, then
one set-based MERGE applies it, matched on `id`.  Ids are name-based, so a
retry after a failure stages the same rows and the MERGE leaves the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.plans.apply import ACTION
from policyflow.plans.loads import apply_batch
from policyflow.sources.tables import conform
from policyflow.specs import DIMENSIONS, TABLE_SCHEMAS


def read_table_ranges(spark: SparkSession, url: str, table: str, column: str, lower, upper,
                      num_partitions: int, properties: dict[str, str] | None = None,
                      schema_name: str | None = None) -> DataFrame:
    """Read `table` in `num_partitions` parallel ranges of `column` between `lower` and `upper`.

    With `schema_name` (one of the six table names) the result is bound by
    name and cast to its declared schema.
    """
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                         numPartitions=num_partitions, properties=dict(properties or {}))
    return conform(df, TABLE_SCHEMAS[schema_name]) if schema_name else df


def dimension_change_set(stored: dict[str, DataFrame], batch: DataFrame, table: str) -> DataFrame:
    """The rows one delivery batch inserts into or updates in an upserted table."""
    nxt = apply_batch(stored, batch).tables[table]
    return nxt.filter(F.col(ACTION).isNotNull()).select(*TABLE_SCHEMAS[table].names)


def merge_statement(table: str, staging: str, schema_name: str) -> str:
    """MERGE applying staged rows to `table`: update compared columns and updated_at, insert new ids."""
    names = TABLE_SCHEMAS[schema_name].names
    updated = list(DIMENSIONS[schema_name].compared) + ["updated_at"] if schema_name in DIMENSIONS else []
    sets = ", ".join(f"{c} = s.{c}" for c in updated)
    cols = ", ".join(names)
    vals = ", ".join(f"s.{c}" for c in names)
    matched = f" WHEN MATCHED THEN UPDATE SET {sets}" if sets else ""
    return (f"MERGE INTO {table} t USING {staging} s ON t.id = s.id{matched}"
            f" WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def apply_change_set(spark: SparkSession, change_set: DataFrame, url: str, table: str, schema_name: str,
                     properties: dict[str, str] | None = None, staging: str | None = None,
                     batch_size: int = 10_000) -> None:
    """Stage `change_set` in the database and apply it to `table` with one MERGE.

    The staging table is replaced on each call; `id` and `created_at` of
    existing rows are never changed.
    """
    props = dict(properties or {})
    staging = staging or f"{table}_staging"
    (change_set.select(*TABLE_SCHEMAS[schema_name].names).write
     .option("batchsize", batch_size).option("truncate", "true")
     .jdbc(url, staging, mode="overwrite", properties=props))
    jvm = spark._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(table, staging, schema_name))
        conn.commit()
        stmt.close()
    finally:
        conn.close()
