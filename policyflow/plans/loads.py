"""Loading deliveries into the stored tables.

`plan_load` works out what a batch of deliveries changes.  `load_batch` runs it as
a job: it writes the lines held back and the change set to a new folder, audits
the new and changed rows (required columns, unique ids, references) before any
stored table is touched, and then publishes a version for each delivery.  The
per-table jobs (`load_insured` ...) return one next table without publishing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.operators.quarantine import conflicting_match_keys, kept_rows, sort_out
from policyflow.operators.validate import clean_feed
from policyflow.plans import apply
from policyflow.plans.apply import CHANGE_SCHEMA, VERSION, rows_of, with_changes
from policyflow.session import new_work_dir
from policyflow.sources.store import StateStore
from policyflow.sources.tables import read_feed, read_tables
from policyflow.specs import INSURED

LOG_COLUMNS = ("table_name", "inserted", "updated")


class LoadRejected(RuntimeError):
    """The audit of a load found violations; the delivery was not published."""


@dataclass(frozen=True)
class Delivery:
    """One delivery file; `arrival` is `received_at` in microseconds since 1970."""

    file_name: str
    received_at: object
    rows: int
    arrival: int


def delivery_order(feed: DataFrame) -> list[Delivery]:
    """Deliveries in the order they are applied: arrival, ties by file name.

    One small row per delivery file reaches the driver; the rows stay on the
    executors.
    """
    rows = apply.deliveries_of(feed).withColumn("arrival", F.unix_micros("received_at")).collect()
    return sorted((Delivery(r.file_name, r.received_at, r.rows, r.arrival) for r in rows),
                  key=lambda d: (d.arrival, d.file_name))


def first_delivery(feed: DataFrame) -> Delivery:
    """The earliest delivery (by arrival, then file name)."""
    order = delivery_order(feed)
    if not order:
        raise ValueError("the feed holds no delivery")
    return order[0]


def delivery_rows(feed: DataFrame, file_name: str, run_ts=None) -> DataFrame:
    """The raw rows of one delivery; `run_ts` replaces its arrival as audit time."""
    rows = feed.filter(F.col("file_name") == file_name)
    if run_ts is not None:
        rows = rows.withColumn("received_at", F.lit(run_ts).cast("timestamp"))
    return rows


def version_numbers(spark: SparkSession, deliveries: list[Delivery], after: int = 0) -> DataFrame:
    """(file_name, version, received_at, rows): the deliveries numbered in the given order from `after` + 1 on."""
    # From Arrow, so that the planner knows how small it is and broadcasts what depends on it.
    table = pa.table({
        "file_name": pa.array([d.file_name for d in deliveries], pa.string()),
        VERSION: pa.array(range(after + 1, after + 1 + len(deliveries)), pa.int64()),
        "arrival": pa.array([d.arrival for d in deliveries], pa.int64()),
        "rows": pa.array([d.rows for d in deliveries], pa.int64())})
    return spark.createDataFrame(table).withColumn("received_at", F.timestamp_micros("arrival"))


@dataclass
class Plan:
    """What a batch of deliveries changes in `stored`: the changed rows, and how many there are."""

    stored: dict[str, DataFrame]
    changes: DataFrame   # see plans.apply
    log: DataFrame       # file_name, table_name, inserted, updated
    deliveries: list[Delivery]

    def next_table(self, name: str) -> DataFrame:
        """One table as all deliveries leave it."""
        return with_changes(self.stored[name], rows_of(self.changes, name), name)


def plan_load(stored: dict[str, DataFrame], batch: DataFrame, folder: str | None = None,
              deliveries: list[Delivery] | None = None, after: int = 0) -> Plan:
    """What the deliveries in `batch` change in `stored`, applied in the order of `deliveries`.

    By default that is their order of arrival.  They get the version numbers from
    `after` + 1 on.  Lines and changes are written under `folder`, a fresh one in the
    shared work folder by default, so everything that follows starts from files.
    """
    spark = batch.sparkSession
    folder = folder or new_work_dir(spark, "load")
    deliveries = delivery_order(batch) if deliveries is None else deliveries
    numbers = version_numbers(spark, deliveries, after)
    kept = apply.in_order(sort_out(batch, folder), numbers)
    apply.change_set(stored, kept).write.parquet(f"{folder}/changes")
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{folder}/changes")
    return Plan(stored, changes, apply.load_log(numbers, kept, changes), deliveries)


def load_batch(spark: SparkSession, store: StateStore, batch: DataFrame,
               deliveries: list[Delivery] | None = None,
               on_written: Callable[[str], None] | None = None) -> DataFrame:
    """Apply the deliveries in `batch` to the store and publish one version for each.

    Returns their log (file_name, table_name, inserted, updated).  If the audit finds
    violations, the deliveries before the first bad one are published, that one and
    those after it are not, and LoadRejected is raised.  `on_written` is called with
    the load's folder after its changes are written and before anything is published.
    A load without violations that stops after that can be finished by `finish_load`.
    """
    start, folder = store.head_number(), store.new_load_folder()
    stored = store.tables()
    plan = plan_load(stored, batch, folder, deliveries, after=start)
    violations = sorted(apply.audit(stored, plan.changes).collect())
    good = violations[0][VERSION] - start - 1 if violations else len(plan.deliveries)

    logs: dict[str, list] = {d.file_name: [] for d in plan.deliveries}
    for r in plan.log.collect():  # seven rows a delivery
        logs[r.file_name].append({c: r[c] for c in LOG_COLUMNS})
    done = [{"file_name": d.file_name, "received_at": d.arrival, "log": logs[d.file_name]} for d in plan.deliveries]
    if not violations:
        store.note_ready(folder, [{**r, "rows": d.rows} for r, d in zip(done, plan.deliveries)], start)
    if on_written is not None:
        on_written(folder)
    store.publish(folder, done[:good], last=start + len(plan.deliveries), after=start)
    if violations:
        raise LoadRejected(f"{plan.deliveries[good].file_name}: " + "; ".join(
            f"{r.table_name} {r.check}: {r.violations}" for r in violations if r[VERSION] == start + good + 1))
    return store.log().filter(F.col(VERSION) > start).select("file_name", *LOG_COLUMNS)


def finish_load(store: StateStore, todo: list[Delivery], on_written: Callable[[str], None] | None = None) -> int:
    """Publish what a stopped load had written and audited; returns how many of `todo` that were.

    Its unpublished deliveries must be the next ones in `todo`, with the same arrival
    and number of lines.  If not, or if no load stopped, nothing is published.
    """
    head = store.head_number()
    for folder, ready in store.ready_loads():
        done, after = head - ready["after"], ready["after"]
        rest = [(d["file_name"], d["received_at"], d["rows"]) for d in ready["deliveries"][done:]]
        if rest != [(d.file_name, d.arrival, d.rows) for d in todo[:len(rest)]]:
            continue
        if on_written is not None:
            on_written(folder)
        records = [{k: d[k] for k in ("file_name", "received_at", "log")} for d in ready["deliveries"]]
        store.publish(folder, records, last=after + len(records), after=after, done=done)
        return len(rest)
    return 0


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.  Each reads the feed and the stored tables from
# `data_dir`; a delivery defaults to the first one by arrival, and the audit
# time to its arrival.


def _one_delivery(spark: SparkSession, data_dir: str, file_name: str | None, run_ts) -> DataFrame:
    feed = read_feed(spark, data_dir)
    if file_name is None:
        file_name = first_delivery(feed).file_name
    return delivery_rows(feed, file_name, run_ts)


def _next_table(spark, data_dir, table, file_name, run_ts) -> DataFrame:
    batch = _one_delivery(spark, data_dir, file_name, run_ts)
    return plan_load(read_tables(spark, data_dir), batch).next_table(table)


def load_insured(spark: SparkSession, data_dir: str, file_name: str | None = None, run_ts=None) -> DataFrame:
    """Next insured table: new names inserted, changed people updated, the rest kept."""
    return _next_table(spark, data_dir, "insured", file_name, run_ts)


def load_agents(spark: SparkSession, data_dir: str, file_name: str | None = None, run_ts=None) -> DataFrame:
    """Next agents table: new emails inserted, changed names or phones updated."""
    return _next_table(spark, data_dir, "agents", file_name, run_ts)


def load_policy(spark: SparkSession, data_dir: str, file_name: str | None = None, run_ts=None) -> DataFrame:
    """Next policies table with insured and agent ids resolved after their own loads."""
    return _next_table(spark, data_dir, "policies", file_name, run_ts)


def load_payments(spark: SparkSession, data_dir: str, file_name: str | None = None, run_ts=None) -> DataFrame:
    """Next payments table: the delivery's payments for policies that have none yet."""
    return _next_table(spark, data_dir, "payments", file_name, run_ts)


def load_claims(spark: SparkSession, data_dir: str, file_name: str | None = None, run_ts=None) -> DataFrame:
    """Next claims table: the delivery's claims for policies that have none yet."""
    return _next_table(spark, data_dir, "claims", file_name, run_ts)


def load_premium(spark: SparkSession, data_dir: str, file_name: str | None = None, run_ts=None) -> DataFrame:
    """Next premium table: premium terms for policies with no premium row yet."""
    return _next_table(spark, data_dir, "premium", file_name, run_ts)


def _log_rows(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS)


def daily_load(spark: SparkSession, data_dir: str, file_name: str | None = None, run_ts=None,
               store_dir: str | None = None) -> DataFrame:
    """Apply one delivery to the stored tables and publish all six next tables.

    Returns one row per table plus 'quarantine' with inserted and updated counts.
    The new state is published in `store_dir` (a fresh folder under the shared
    work folder by default), seeded from the tables in `data_dir`.
    """
    batch = _one_delivery(spark, data_dir, file_name, run_ts)
    store = StateStore(spark, store_dir or new_work_dir(spark, "daily-load"), base=data_dir)
    return _log_rows(load_batch(spark, store, batch))


def first_load(spark: SparkSession, data_dir: str, file_name: str | None = None, run_ts=None,
               store_dir: str | None = None) -> DataFrame:
    """Load one delivery into six empty tables; counts as in daily_load."""
    batch = _one_delivery(spark, data_dir, file_name, run_ts)
    store = StateStore(spark, store_dir or new_work_dir(spark, "first-load"), base=None)
    return _log_rows(load_batch(spark, store, batch))


def change_set(spark: SparkSession, data_dir: str, file_name: str | None = None, run_ts=None) -> DataFrame:
    """Every insert and update one delivery causes in insured, agents and policies."""
    batch = _one_delivery(spark, data_dir, file_name, run_ts)
    return plan_load(read_tables(spark, data_dir), batch).changes.filter(F.col("table_name").isin("insured", "agents", "policies")).select(
        "table_name", "key_value", "action", F.size("changed_columns").cast("int").alias("changed_count"))


def insured_changes(stored: DataFrame, clean_delivery: DataFrame) -> DataFrame:
    """Per stored insured row named in the delivery, the compared columns it changes."""
    kept = kept_rows(clean_delivery, conflicting_match_keys(clean_delivery))
    incoming = kept.select(INSURED.key, *INSURED.compared).distinct()
    inc = incoming.select(*[F.col(c).alias(f"_in_{c}") for c in (INSURED.key, *INSURED.compared)])
    j = stored.join(inc, stored[INSURED.key].eqNullSafe(inc[f"_in_{INSURED.key}"]), "inner")
    diff = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_in_{c}")), F.lit(c)) for c in INSURED.compared]))
    return j.select("id", INSURED.key, diff.alias("changed_columns"))


def changed_columns(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Which compared columns a delivery changes for each stored insured person it names."""
    batch = _one_delivery(spark, data_dir, file_name, None)
    return insured_changes(read_tables(spark, data_dir)["insured"], clean_feed(batch))
