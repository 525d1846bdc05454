"""Repairing stored tables: duplicates merged, references moved along, broken rows taken out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.operators.checks import null_counts, orphan_references, repeated_keys
from policyflow.session import new_work_dir
from policyflow.sources.store import StateStore
from policyflow.sources.tables import read_tables
from policyflow.specs import FOREIGN_KEYS, MATCH_KEYS, REQUIRED_COLUMNS, TABLE_SCHEMAS, TABLES


class RepairFailed(RuntimeError):
    """The repaired tables still break a constraint; nothing was published."""


def judge(rows: DataFrame, table: str, judged: dict[str, DataFrame], run_ts) -> DataFrame:
    """`rows` of a table with `reason` and `kept_id` for those to take out.

    `judged` holds the parent tables, judged before.  References to merged parents
    move to the one kept, and only such rows get `run_ts` as updated_at.
    """
    moved = F.lit(False)
    orphan = F.lit(False)
    for child, column, parent in FOREIGN_KEYS:
        if child != table:
            continue
        merged = judged[parent].filter("reason = 'duplicate'").select(
            F.col("id").alias(column), F.col("kept_id").alias(f"_to_{column}"))
        rows = rows.join(merged, column, "left").withColumn(f"_moved_{column}", F.col(f"_to_{column}").isNotNull())
        rows = rows.withColumn(column, F.coalesce(f"_to_{column}", column))
        there = judged[parent].filter("reason IS NULL").select(F.col("id").alias(column), F.lit(True).alias(f"_has_{column}"))
        rows = rows.join(there, column, "left")
        moved |= F.col(f"_moved_{column}")
        orphan |= F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[table]])
    reason = F.when(missing, "missing_value").when(orphan, "orphan")
    updated = F.when(moved, F.lit(run_ts).cast("timestamp_ntz")).otherwise(F.col("updated_at"))
    names = TABLE_SCHEMAS[table].names
    rows = rows.withColumns({"reason": reason, "updated_at": updated}).select(*names, "reason")
    if table not in MATCH_KEYS:
        return rows.withColumn("kept_id", F.lit(None).cast("string"))
    key = MATCH_KEYS[table]
    # Only keys found twice are joined back, so a frequent NULL name meets nothing.
    twice = (rows.filter(F.col("reason").isNull() & F.col(key).isNotNull()).groupBy(key)
             .agg(F.min("id").alias("_least"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
    merges = F.col("reason").isNull() & (F.col("id") != F.col("_least"))
    return rows.join(twice, key, "left").select(
        *names, F.when(merges, "duplicate").otherwise(F.col("reason")).alias("reason"),
        F.when(merges, F.col("_least")).alias("kept_id"))


def check_constraints(tables: dict[str, DataFrame]) -> None:
    """Raise RepairFailed if a required value is missing, an id or key repeats or a reference leads nowhere."""
    broken = {
        "missing values": null_counts(tables).filter("null_rows > 0"),
        "repeated keys": repeated_keys(tables).filter("key_value IS NOT NULL"),
        "orphans": orphan_references(tables),
    }
    found = [name for name, rows in broken.items() if not rows.isEmpty()]
    if found:
        raise RepairFailed(", ".join(found))


def repair(store: StateStore, folder: str, run_ts=None) -> DataFrame:
    """Publish repaired tables in the store, all six or none, and return what was taken out.

    Parents are repaired before the tables that refer to them.  In each table,
    references to merged rows move first.  Then rows without a required value and rows
    whose parent is gone are quarantined.  At last people, agents and policies with
    the same name, email or number merge into the row with the smallest id.  Rows taken
    out stay under `folder`, with all their columns and the reason.  `run_ts` stamps
    rows whose references moved; the time of the run by default.
    """
    spark = store.spark
    run_ts = run_ts or spark.range(1).select(F.localtimestamp()).first()[0]
    judged: dict[str, DataFrame] = {}
    for t, rows in store.tables().items():
        found = judge(rows, t, judged, run_ts)
        found.write.parquet(f"{folder}/judged/{t}")
        judged[t] = spark.read.schema(found.schema).parquet(f"{folder}/judged/{t}")
        judged[t].filter("reason IS NOT NULL").write.parquet(f"{folder}/taken_out/{t}")
    store.publish_tables({t: df.filter("reason IS NULL") for t, df in judged.items()}, check_constraints)
    return reduce(DataFrame.unionByName, [
        spark.read.schema(judged[t].schema).parquet(f"{folder}/taken_out/{t}").select(
            F.lit(t).alias("table_name"), "id", "reason", "kept_id") for t in TABLES])


def repair_stored_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Repair the tables in `data_dir` into a store; one row for each row taken out."""
    store = StateStore(spark, store_dir or new_work_dir(spark, "repaired"), base=data_dir)
    return repair(store, new_work_dir(spark, "repair"))
