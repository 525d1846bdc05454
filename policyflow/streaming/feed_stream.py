"""Structured Streaming over delivered feed files.

Each new CSV file in the landing folder is one delivery; its arrival time is
the file's modification time.  The file source picks files oldest first and
never splits a file across micro-batches, so every per-delivery computation
sees whole deliveries.  Exactly-once results come from two mechanisms:

* validation streams write through Spark's file sink, whose own log makes a
  retried micro-batch invisible;
* loads and per-delivery counts run in `foreachBatch` and publish through a
  commit record per micro-batch (and the state store's per-delivery commit
  log), so a replayed batch id or an already applied file is skipped.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.operators.validate import rejects_of, valid_rows, validate_feed
from policyflow.plans.feed_queries import quality_by_delivery
from policyflow.plans.loads import load_batch
from policyflow.plans.replay import store_log
from policyflow.sources.csv import READ_OPTIONS
from policyflow.sources.store import FileSystem, StateStore
from policyflow.specs import FEED_COLUMNS, FEED_CSV_SCHEMA


def feed_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw feed rows: file_name, received_at (file modification time), 27 text columns."""
    reader = (spark.readStream.schema(FEED_CSV_SCHEMA).options(**READ_OPTIONS)
              .option("enforceSchema", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_delivery(reader.csv(landing))


def _with_delivery(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        *FEED_COLUMNS,
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_feed_load(spark: SparkSession, landing: str, store: StateStore, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply each newly arrived feed file to the store, once, in arrival order, ties by file name.

    Every file gets its own version of the tables.  Runs until the files present now
    are processed (`availableNow`); calling it again later picks up only new files.
    Returns the store's load log.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("received_at").alias("t")).first().t
        if newest is None:
            return
        # The source may cut between files that arrived at the same moment; the
        # others of that moment come along, so that their names decide the order.
        equal = spark.read.schema(FEED_CSV_SCHEMA).options(**READ_OPTIONS).option("enforceSchema", "false").csv(landing)
        equal = _with_delivery(equal).filter(F.col("received_at") == F.lit(newest))
        batch = batch.filter(F.col("received_at") < F.lit(newest)).unionByName(equal)
        batch = batch.join(F.broadcast(store.applied_files()), "file_name", "left_anti")
        if not batch.isEmpty():
            load_batch(spark, store, batch)

    stream = feed_file_stream(spark, landing, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return store_log(store)


def validate_feed_stream(spark: SparkSession, landing: str, quarantine: str, staging: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously split arriving feed rows into a typed staging table and a quarantine table.

    Both outputs are file sinks with their own checkpoints.  Returns the
    quarantine table.
    """
    stream = feed_file_stream(spark, landing, max_files_per_trigger)
    validated = validate_feed(stream)
    rejects = rejects_of(validated)
    valid = valid_rows(validated)
    queries = [
        rejects.writeStream.format("parquet").option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start(),
        valid.writeStream.format("parquet").option("path", staging)
        .option("checkpointLocation", f"{checkpoint}/staging").trigger(availableNow=True).start(),
    ]
    for q in queries:
        _run(q)
    return spark.read.parquet(quarantine)


class BatchOutputs:
    """Per-micro-batch output folders published by commit records.

    A batch writes into a fresh folder and then records it under its batch
    id; a batch id that is already recorded is skipped, so retries add
    nothing.  Readers see recorded folders only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.fs = spark, root.rstrip("/"), FileSystem(spark)

    def done(self, batch_id: int) -> bool:
        return self.fs.exists(f"{self.root}/_commits/{batch_id:010d}.json")

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        folder = f"{self.root}/batch-{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        self.fs.write_new_text(f"{self.root}/_commits/{batch_id:010d}.json",
                               json.dumps({"batch_id": batch_id, "folder": folder}))

    def read(self, schema: str) -> DataFrame:
        names = [n for n in self.fs.list_names(f"{self.root}/_commits") if n.endswith(".json")]
        folders = [json.loads(self.fs.read_text(f"{self.root}/_commits/{n}"))["folder"] for n in names]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*folders)


QUALITY_SCHEMA = ("file_name string, rows bigint, valid_rows bigint, rejected_rows bigint, "
                  "repeat_rows bigint, conflicting_keys bigint, distinct_policies bigint")


def delivery_quality_stream(spark: SparkSession, landing: str, result: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one quality row per delivery current while files stream in; returns the result table."""
    outputs = BatchOutputs(spark, result)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        outputs.write(quality_by_delivery(batch), batch_id)

    stream = feed_file_stream(spark, landing, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return outputs.read(QUALITY_SCHEMA)
