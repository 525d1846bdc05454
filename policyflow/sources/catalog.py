"""Catalog tables: create the target tables, replace a table's rows, export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow.plans.report import build_policy_report
from policyflow.session import new_work_dir
from policyflow.sources.csv import read_delimited, write_delimited
from policyflow.sources.tables import read_table, read_tables
from policyflow.specs import FEED_COLUMNS, TABLE_SCHEMAS, TABLES, DEFAULT_CUTOFF


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables_if_absent(spark: SparkSession, namespace: str, location: str | None = None) -> DataFrame:
    """Create the namespace and each of the six target tables that does not exist yet.

    New tables are empty Parquet tables with the declared columns; existing
    tables keep their definition and rows.  Returns (table_name, row_count,
    created).
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")
    rows = []
    for t in TABLES:
        name = f"`{namespace}`.`{t}`"
        created = not spark.catalog.tableExists(name)
        if created:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(TABLE_SCHEMAS[t])}) USING parquet")
        rows.append((t, created))
    flags = spark.createDataFrame(rows, "table_name string, created boolean")
    counts = None
    for t in TABLES:
        c = spark.table(f"`{namespace}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(flags, "table_name").select("table_name", "row_count", "created")


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Append `rows` to catalog table `table`, creating it if it does not exist; returns the table.

    A new table gets the names and types of `rows`; an existing one keeps its
    definition.  Values go to columns by name and are cast to their types; columns
    that `rows` lacks become NULL.  A column that the table lacks is a ValueError.
    An append that fails, also half-way, adds nothing.
    """
    if not spark.catalog.tableExists(table):
        rows.write.format("parquet").saveAsTable(table)
        return spark.table(table)
    target = spark.table(table).schema
    given = {c.lower(): c for c in rows.columns}
    unknown = given.keys() - {f.name.lower() for f in target}
    if unknown or len(given) < len(rows.columns):
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown)) or 'for one of two equal names'}")
    value = lambda f: F.col(f"`{given[f.name.lower()]}`") if f.name.lower() in given else F.lit(None)
    rows.select(*[value(f).cast(f.dataType).alias(f.name) for f in target]).write.insertInto(table)
    return spark.table(table)


def truncate_and_reload(spark: SparkSession, table: str, replacement: DataFrame) -> DataFrame:
    """Replace all rows of catalog table `table` with `replacement`, keeping its definition.

    The replacement is checkpointed first, so it may be derived from the
    table it replaces; columns are bound by name and cast to the table's types.
    """
    target = spark.table(table)
    rows = replacement.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                for f in target.schema.fields]).checkpoint()
    rows.write.insertInto(table, overwrite=True)
    return spark.table(table)


def delimited_export(spark: SparkSession, data_dir: str, table: str = "insured",
                     target: str | None = None) -> DataFrame:
    """Export a stored table as '|'-separated files with a header, and read them back typed."""
    path = target or f"{new_work_dir(spark, 'export')}/{table}"
    write_delimited(read_table(spark, data_dir, table), path)
    return read_delimited(spark, path, TABLE_SCHEMAS[table])


def policy_report_export(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                         target: str | None = None) -> DataFrame:
    """Write the policy report as '|'-separated files for business users; read back as text."""
    path = target or f"{new_work_dir(spark, 'export')}/policy_report"
    write_delimited(build_policy_report(read_tables(spark, data_dir), cutoff), path)
    text = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])
    return read_delimited(spark, path, text)
