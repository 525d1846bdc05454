"""Earlier and alternative states of the tables that loads overwrite.

The store keeps every row that a delivery inserted or changed, so former states are
read, not rebuilt.  What another set or order of deliveries would have led to is
worked out from the same validated lines and compared row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policyflow.operators.quarantine import sort_out
from policyflow.plans.apply import CHANGE_SCHEMA, VERSION, change_set, in_order, rows_of, with_changes
from policyflow.plans.loads import Delivery, delivery_order, version_numbers
from policyflow.plans.replay import replayed
from policyflow.session import new_work_dir
from policyflow.sources.store import StateStore
from policyflow.sources.tables import read_feed, read_tables
from policyflow.specs import DIMENSIONS, PARENT_TABLES, TABLE_SCHEMAS

# References of policies, with the table and column that tell what they stand for.
NAMES = {"insured_id": ("insured", "insured_name"), "agent_id": ("agents", "agent_email")}


def _with_names(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """`rows` of policies with insured_name and agent_email beside their references, NULL if there is none."""
    for reference, (table, name) in NAMES.items():
        wanted = rows.select(F.col(reference).alias("id")).distinct()
        known = tables[table].join(wanted, "id", "left_semi").select(F.col("id").alias(reference), name)
        rows = rows.join(known, reference, "left")
    return rows


def table_history(store: StateStore, table: str) -> DataFrame:
    """Every state of the rows of an upserted table, with `valid_from` and `valid_to`.

    A state ends when the next one of the same row begins; the current one has no
    end.  Rows that no delivery changed are passed through without a shuffle.
    """
    columns = [c for c in TABLE_SCHEMAS[table].names if c not in ("created_at", "updated_at")]
    changed = rows_of(store.changes(), table)
    first = store.initial_tables()[table].withColumn(VERSION, F.lit(0).cast("long"))
    touched = changed.select("id").distinct()
    states = changed.unionByName(first.join(touched, "id", "left_semi"))
    end = F.lead("updated_at").over(Window.partitionBy("id").orderBy(VERSION))
    still = first.join(touched, "id", "left_anti").withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    return states.withColumn("valid_to", end).unionByName(still).select(
        *columns, F.col("updated_at").alias("valid_from"), "valid_to")


def policy_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every state of the policies while all deliveries are applied, each with its period of validity.

    The histories of insured people, agents and policies are written to `target`, a
    fresh folder in the shared work folder by default.
    """
    store = replayed(spark, data_dir)
    target = target or new_work_dir(spark, "history")
    for table in ("insured", "agents"):
        table_history(store, table).write.parquet(f"{target}/{table}")
    # Names and emails are match keys, which no update changes: the row as first stored has them.
    first, inserted = store.initial_tables(), store.changes().filter("action = 'insert'")
    named = {t: first[t].unionByName(rows_of(inserted, t).drop(VERSION)) for t in ("insured", "agents")}
    rows = _with_names(table_history(store, "policies"), named).select(
        "id", "policy_number", "policy_start_date", "policy_end_date", "policy_type", "insured_name", "agent_email",
        "valid_from", "valid_to")
    rows.write.parquet(f"{target}/policies")
    return spark.read.schema(rows.schema).parquet(f"{target}/policies")


class Outcomes:
    """What different sets or orders of deliveries make of the same stored tables."""

    def __init__(self, stored: dict[str, DataFrame], feed: DataFrame, folder: str):
        self.stored, self.folder, self.spark = stored, folder, feed.sparkSession
        self.lines = sort_out(feed, folder)

    def of(self, name: str, deliveries: list[Delivery], tables: tuple[str, ...] = PARENT_TABLES) -> DataFrame:
        """The changes that `deliveries` make in this order, kept under `name`."""
        path = f"{self.folder}/{name}"
        change_set(self.stored, in_order(self.lines, version_numbers(self.spark, deliveries)), tables).write.parquet(path)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(path)

    def differences(self, one: DataFrame, other: DataFrame) -> DataFrame:
        """(table_name, key_value, in_one, in_other, columns) of rows that two outcomes leave different.

        `columns` lists (column_name, one, other) as text for each compared column that
        differs.  For policies the referenced names stand in for the ids.  Only
        rows that either outcome changed are looked at.
        """
        value = lambda side, c: F.col(side).getField(c)
        parts = []
        for table in PARENT_TABLES:
            dim, sides = DIMENSIONS[table], {"one": one, "other": other}
            row = F.struct(dim.key, *dim.compared).alias("_row")
            # Both outcomes go through one shuffle, and only rows that they leave different go on from there.
            changed = reduce(DataFrame.unionByName, [
                rows_of(changes, table).select("id", row, F.lit(side).alias("_side"), VERSION) for side, changes in sides.items()])
            last = changed.groupBy("id").agg(*[
                F.max_by("_row", F.when(F.col("_side") == side, F.col(VERSION))).alias(side) for side in sides])
            last.filter(~F.col("one").eqNullSafe(F.col("other"))).write.parquet(path := new_work_dir(self.spark, "different"))
            rows = self.spark.read.schema(last.schema).parquet(path)
            # A row that one outcome does not change is there as it was stored.
            lone = rows.filter("one IS NULL OR other IS NULL").select("id")
            rows = rows.join(self.stored[table].join(lone, "id", "left_semi").select("id", row), "id", "left")
            rows = rows.select("id", *[F.coalesce(side, "_row").alias(side) for side in sides])
            for side, changes in sides.items():
                compared = {c: value(side, c) for c in dim.compared}
                if table == "policies":
                    inserted = changes.filter("action = 'insert'")
                    rows = _with_names(rows.withColumns({c: value(side, c) for c in NAMES}), {
                        t: self.stored[t].unionByName(rows_of(inserted, t).drop(VERSION)) for t in ("insured", "agents")})
                    compared = {NAMES[c][1] if c in NAMES else c: F.col(NAMES[c][1]) if c in NAMES else v for c, v in compared.items()}
                texts = F.struct(value(side, dim.key).cast("string").alias("key"), *[v.cast("string").alias(c) for c, v in compared.items()])
                rows = rows.withColumn(side, F.when(F.col(side).isNotNull(), texts)).select("id", *sides)
            columns = F.array_compact(F.array(*[
                F.when(~value("one", c).eqNullSafe(value("other", c)), F.struct(
                    F.lit(c).alias("column_name"), value("one", c).alias("one"), value("other", c).alias("other")))
                for c in compared]))
            parts.append(rows.select(
                F.lit(table).alias("table_name"), F.coalesce(value("one", "key"), value("other", "key")).alias("key_value"),
                F.col("one").isNotNull().alias("in_one"), F.col("other").isNotNull().alias("in_other"), columns.alias("columns")))
        return reduce(DataFrame.unionByName, parts).filter("NOT in_one OR NOT in_other OR size(columns) > 0")


def overwritten_late(stored: dict[str, DataFrame], feed: DataFrame, folder: str) -> DataFrame:
    """Values that differ because deliveries were applied as they arrived and not by business day."""
    outcomes, deliveries = Outcomes(stored, feed, folder), delivery_order(feed)
    arrived = outcomes.of("by_arrival", deliveries)
    proper = outcomes.of("by_business_day", sorted(deliveries, key=lambda d: d.file_name))
    return outcomes.differences(arrived, proper).select("table_name", "key_value", F.inline("columns")).select(
        "table_name", "key_value", "column_name", F.col("one").alias("loaded_value"), F.col("other").alias("correct_value"))


def late_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that a late delivery set back to an older state, with the value that should stand.

    File names hold the business day, so their order is the one the deliveries should have come in.
    """
    return overwritten_late(read_tables(spark, data_dir), read_feed(spark, data_dir), new_work_dir(spark, "late"))


def without_delivery(store: StateStore, feed: DataFrame, file_name: str) -> DataFrame:
    """Take an applied delivery back out: the store is left as if it had never arrived.

    Publishes the six tables that the other deliveries of `feed` make of the store's
    first state.  The delivery stays on record as applied, so a replay does not bring
    it back.  Returns (table_name, key_value, action, changed_columns) for each insured,
    agents or policies row that goes or changes.
    """
    folder, deliveries = new_work_dir(store.spark, "withdraw"), delivery_order(feed)
    outcomes = Outcomes(store.initial_tables(), feed, folder)
    before = outcomes.of("before", deliveries)
    after = outcomes.of("after", [d for d in deliveries if d.file_name != file_name], tuple(TABLE_SCHEMAS))
    store.publish_tables({t: with_changes(df, rows_of(after, t), t) for t, df in outcomes.stored.items()})
    return outcomes.differences(before, after).select(
        "table_name", "key_value", F.when(F.col("in_other"), "changed").otherwise("removed").alias("action"),
        F.when(F.col("in_other"), F.col("columns.column_name")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def withdraw_delivery(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Withdraw a delivery, by default the one with the most lines, after all have been applied."""
    store, feed = replayed(spark, data_dir), read_feed(spark, data_dir)
    if file_name is None:
        file_name = min(delivery_order(feed), key=lambda d: (-d.rows, d.file_name)).file_name
    return without_delivery(store, feed, file_name)
