"""What an ordered batch of feed deliveries changes in the six stored tables.

Loading deliveries one after another is a fold: each delivery upserts insured
people, agents and policies and inserts children for policies that have none,
on top of the state the previous delivery left.  Because updates overwrite
and ids never change, that fold has a closed form which Spark can evaluate for
any number of deliveries at once:

* per match key, the versions the deliveries carry form a chain in loading
  order; a window `lag` over the chain says which delivery changed what;
* a stored row is compared only with the first version of its key, after which
  it follows the chain;
* the id a name or number resolves to never depends on time (stored rows keep
  their ids, new keys get a name-based id), so policies can resolve their
  insured and agent ids without waiting for earlier deliveries;
* a child row is inserted by the first delivery that carries its policy, and
  only when the policy had no such child before the batch.

The result is a change set: one whole row for each row that a delivery inserts
or updates, tagged with the delivery's version number.  The state after any
delivery follows from it, so one pass over many deliveries still gives each of
them a version of its own.

The cost follows the deliveries, not the store: stored tables are only cut down to
the keys the deliveries name, with semi joins that Spark broadcasts while the
keys are few, and are neither grouped nor shuffled nor rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow.functions.cleaning import utc_wall_clock
from policyflow.functions.ids import stable_uuid
from policyflow.specs import (
    AGENTS, CHILDREN, FOREIGN_KEYS, INSURED, POLICIES, REQUIRED_COLUMNS, TABLE_SCHEMAS, TABLES, Child, Dimension,
)

VERSION = "version"   # number of the version a delivery makes: the order deliveries are applied in
RUN_TS = "run_ts"     # audit time of a delivery: its arrival as UTC wall clock
KEY = "_match"  # see `matched`
UUID_PATTERN = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"

# A change set: what every change has, then one struct column per table, filled for its own rows.
CHANGE_SCHEMA = T.StructType([
    T.StructField(VERSION, T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("key_value", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("changed_columns", T.ArrayType(T.StringType())),
    *[T.StructField(t, TABLE_SCHEMAS[t]) for t in TABLES],
    T.StructField("table_name", T.StringType()),
])


def deliveries_of(feed: DataFrame) -> DataFrame:
    """One row per delivery file: its arrival (latest received_at) and its line count."""
    return feed.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows"))


def in_order(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """`rows` with the version and run_ts of their delivery, from `numbers` (file_name, version, received_at).

    `numbers` has one row per delivery file, so the broadcast is as small as the calendar.
    """
    own = numbers.select("file_name", VERSION, utc_wall_clock(F.col("received_at")).alias(RUN_TS))
    return rows.drop("received_at").join(F.broadcast(own), "file_name")


def min_id_by(table: DataFrame, key: str, alias: str) -> DataFrame:
    """Smallest stored id per key value (NULL is a key of its own)."""
    return table.groupBy(key).agg(F.min("id").alias(alias))


def matched(c: Column) -> Column:
    """A match key as text that is never NULL, so that equal keys, NULL included, meet in one shuffle."""
    return F.coalesce(F.concat(F.lit("v"), c), F.lit("n"))


def _named(stored: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """The stored rows whose key occurs in `rows`; both have it in the column KEY."""
    return stored.withColumn(KEY, matched(F.col(key))).join(rows.select(KEY).distinct(), KEY, "left_semi")


def _resolve(rows: DataFrame, stored: DataFrame, key: str, alias: str, entity: str) -> DataFrame:
    """Add `alias`: the smallest stored id of the row's key, else the name-based id of a new key."""
    rows = rows.withColumn(KEY, matched(F.col(key)))
    joined = rows.join(min_id_by(_named(stored, key, rows), KEY, alias), KEY, "left").drop(KEY)
    return joined.withColumn(alias, F.coalesce(F.col(alias), stable_uuid(entity, F.col(key))))


def _change_rows(rows: DataFrame, table: str, key: str) -> DataFrame:
    """`rows` in the shape of a change set; they have the table's columns and the common ones."""
    own = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[table].fields])
    tables = [(own if t == table else F.lit(None).cast(TABLE_SCHEMAS[t])).alias(t) for t in TABLES]
    return rows.select(VERSION, "file_name", F.col(key).cast("string").alias("key_value"), "action",
                       "changed_columns", *tables, F.lit(table).alias("table_name"))


def dimension_changes(stored: DataFrame, versions: DataFrame, dim: Dimension) -> DataFrame:
    """Rows of an upserted table that deliveries insert or update, one per row and delivery.

    `versions` has version, file_name, run_ts, the key and the compared columns.
    Rows of one delivery and key are equal.  They are shuffled once, by key, for
    all that follows.
    """
    k, cols = dim.key, dim.compared
    versions = versions.withColumn(KEY, matched(F.col(k)))
    order = Window.partitionBy(KEY).orderBy(VERSION)
    chain = versions.repartition(KEY).distinct().select(
        "*", F.row_number().over(order).alias("_at"), F.first(RUN_TS).over(order).alias("_first_ts"),
        F.lag(F.struct(*cols)).over(order).alias("_previous"))
    known = _named(stored, k, versions).select(KEY, "id", "created_at", F.struct(*cols).alias("_stored"))
    rows = chain.join(known, KEY, "left")

    before = F.when(F.col("_at") == 1, F.col("_stored")).otherwise(F.col("_previous"))
    is_new = (F.col("_at") == 1) & F.col("id").isNull()
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_before").getField(c)), F.lit(c)) for c in cols]))
    rows = (rows.withColumns({"_before": before, "_new": is_new})
            .filter(F.col("_new") | ~F.struct(*cols).eqNullSafe(F.col("_before")))
            .withColumn("changed_columns", F.when(~F.col("_new"), changed).otherwise(F.array().cast("array<string>")))
            .withColumns({"action": F.when(F.col("_new"), "insert").otherwise("update"),
                          "id": F.coalesce("id", stable_uuid(dim.entity, F.col(k))),
                          "created_at": F.coalesce("created_at", "_first_ts"), "updated_at": F.col(RUN_TS)}))
    return _change_rows(rows, dim.table, k)


def child_changes(stored: DataFrame, kept: DataFrame, first: DataFrame, child: Child) -> DataFrame:
    """Rows that deliveries insert into an insert-only child table.

    `first` has (KEY, version, policy_id) for each policy in `kept`: the first delivery
    that carries it.  Only that one's lines count, and only if the policy had no child.
    Identical lines are counted and expanded again, so repeats keep their multiplicity.
    """
    cols = child.payload
    had = stored.select("policy_id").join(first, "policy_id", "left_semi")
    lines = kept.select(matched(F.col("policy_number")).alias(KEY), VERSION, "file_name", RUN_TS, *cols)
    new = (lines.join(first.join(had, "policy_id", "left_anti"), [KEY, VERSION])
           .groupBy(KEY, VERSION, "policy_id", "file_name", RUN_TS, *cols).agg(F.count(F.lit(1)).alias("_n"))
           .select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy")))
    payload = [F.col(c) for c in cols]
    new = new.withColumns({
        "id": stable_uuid(child.table, F.col("file_name"), F.col("policy_id"), *payload, F.col("_copy")),
        "created_at": F.col(RUN_TS), "updated_at": F.col(RUN_TS), "action": F.lit("insert"),
        "changed_columns": F.array().cast("array<string>")})
    return _change_rows(new, child.table, "policy_id")


def change_set(stored: dict[str, DataFrame], kept: DataFrame, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """All changes that the lines in `kept` (with version and run_ts) make to `stored`, in version order."""
    parts = []
    for dim in (INSURED, AGENTS):
        if dim.table in tables:
            versions = kept.select("file_name", VERSION, RUN_TS, dim.key, *dim.compared)
            if dim is AGENTS:  # few, and some on very many lines, which are better reduced before they are shuffled
                versions = versions.distinct()
            parts.append(dimension_changes(stored[dim.table], versions, dim))
    if "policies" in tables:
        # Policies compare resolved ids: a name has the same id for every delivery.
        versions = kept.select("file_name", VERSION, RUN_TS, "policy_number", "policy_start_date",
                               "policy_end_date", "policy_type", "insured_name", "agent_email")
        versions = _resolve(versions, stored["insured"], "insured_name", "insured_id", INSURED.entity)
        versions = _resolve(versions, stored["agents"], "agent_email", "agent_id", AGENTS.entity)
        parts.append(dimension_changes(stored["policies"], versions.drop("insured_name", "agent_email"), POLICIES))
    children = [c for t, c in CHILDREN.items() if t in tables]
    if children:
        numbers = kept.groupBy("policy_number").agg(F.min(VERSION).alias(VERSION))
        first = _resolve(numbers, stored["policies"], "policy_number", "policy_id", POLICIES.entity).select(
            matched(F.col("policy_number")).alias(KEY), VERSION, "policy_id")
        parts += [child_changes(stored[c.table], kept, first, c) for c in children]
    return reduce(DataFrame.union, parts)


def rows_of(changes: DataFrame, table: str) -> DataFrame:
    """The changed rows of one table, with their version."""
    return changes.filter(F.col("table_name") == table).select(VERSION, f"{table}.*")


def with_changes(stored: DataFrame, changed: DataFrame, table: str) -> DataFrame:
    """A stored table after changes: `changed` has its columns and a version, the latest of a row counts."""
    names = TABLE_SCHEMAS[table].names
    if table in CHILDREN:
        return stored.select(*names).unionByName(changed.select(*names))
    latest = changed.groupBy("id").agg(F.max_by(F.struct(*names), VERSION).alias("_row")).select("_row.*")
    return stored.select(*names).join(changed.select("id"), "id", "left_anti").union(latest)


def load_log(numbers: DataFrame, kept: DataFrame, changes: DataFrame) -> DataFrame:
    """Seven rows per delivery: inserted and updated rows per table, plus quarantined lines."""
    counts = changes.groupBy("file_name", "table_name").agg(
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"))
    held = (numbers.join(kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept")), "file_name", "left")
            .select("file_name", F.lit("quarantine").alias("table_name"),
                    (F.col("rows") - F.coalesce("kept", F.lit(0))).alias("inserted"), F.lit(0).alias("updated")))
    grid = numbers.select("file_name", F.explode(F.array(*map(F.lit, (*TABLES, "quarantine")))).alias("table_name"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return grid.join(counts.unionByName(held), ["file_name", "table_name"], "left").select(
        "file_name", "table_name", count("inserted"), count("updated"))


def _short(c: Column) -> Column:
    """An id in as few bytes as tell it apart: 16 for UUID text, more than that for any other text."""
    digits = F.unhex(F.replace(c, F.lit("-"), F.lit("")))
    return F.when(c.rlike(UUID_PATTERN), digits).otherwise(F.concat(F.encode(c, "UTF-8"), F.lit(bytes(17))))


def _references() -> Column:
    """(parent table, short id) of each reference that a change's row holds."""
    return F.array_compact(F.array(*[
        F.when(F.col(f"{child}.{column}").isNotNull(),
               F.struct(F.lit(parent).alias("table_name"), _short(F.col(f"{child}.{column}")).alias("id")))
        for child, column, parent in FOREIGN_KEYS]))


def audit(stored: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Constraints that new and changed rows break: (version, table_name, check, violations).

    Checked are required columns, unique ids and references.  Of the stored tables
    only the id columns are read, in one pass that keeps the ids the changes name.
    """
    row_id = F.coalesce(*[F.col(f"{t}.id") for t in TABLES])
    missing = reduce(lambda a, b: a | b, [
        (F.col("table_name") == t) & reduce(lambda a, b: a | b, [F.col(f"{t}.{c}").isNull() for c in REQUIRED_COLUMNS[t]])
        for t in TABLES])
    nulls = (changes.filter(missing).groupBy(VERSION, "table_name").agg(F.count(F.lit(1)).alias("violations"))
             .withColumn("check", F.lit("not_null")))
    ids = changes.select(VERSION, "table_name", _short(row_id).alias("id"), "action")
    repeated = (ids.groupBy(VERSION, "table_name", "id").agg(F.count(F.lit(1)).alias("violations"))
                .filter("violations > 1").drop("id").withColumn("check", F.lit("unique_id")))

    inserted = ids.filter("action = 'insert'").select(VERSION, "table_name", "id")
    wanted = changes.select(VERSION, F.col("table_name").alias("child"), F.explode(_references()).alias("ref")).select(
        VERSION, "child", "ref.table_name", "ref.id")
    named = inserted.select("table_name", "id").unionByName(wanted.select("table_name", "id")).distinct()
    every = reduce(DataFrame.unionByName, [stored[t].select(F.lit(t).alias("table_name"), _short(F.col("id")).alias("id")) for t in TABLES])
    present = every.join(named, ["table_name", "id"], "left_semi").select("table_name", "id", F.lit(True).alias("stored"))
    taken = (inserted.join(present, ["table_name", "id"]).groupBy(VERSION, "table_name")
             .agg(F.count(F.lit(1)).alias("violations")).withColumn("check", F.lit("unique_id")))
    parents = present.drop("stored").withColumn("since", F.lit(0).cast("bigint")).unionByName(
        inserted.select("table_name", "id", F.col(VERSION).alias("since"))).groupBy("table_name", "id").agg(
        F.min("since").alias("since"))
    orphans = (wanted.join(parents, ["table_name", "id"], "left")
               .filter(F.col("since").isNull() | (F.col("since") > F.col(VERSION)))
               .groupBy(VERSION, F.col("child").alias("table_name")).agg(F.count(F.lit(1)).alias("violations"))
               .withColumn("check", F.lit("foreign_key")))
    return reduce(DataFrame.unionByName, [nulls, repeated, taken, orphans]).select(
        VERSION, "table_name", "check", "violations")
