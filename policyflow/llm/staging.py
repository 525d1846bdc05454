"""Intermediate tables of the corpus operators, and batch sizes for Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from policyflow.session import new_work_dir, settings


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """`<data_dir>/<name>.parquet` through Spark's reader, so any store that Spark reaches works."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of `df` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the cluster's shared work folder and read it back.

    Later steps then start from files: a lost executor costs only the tasks it
    ran since, and a table used twice is computed once.  What was shuffled for it is
    dropped as soon as it is written.
    """
    path = new_work_dir(df.sparkSession, purpose)
    with settings(df.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Slices whose array temporaries stay in a processor's cache; passes over them run about three times as fast.
CACHED = 256 << 10


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that `column` holds about `max_bytes` in each, one row at least.

    Array temporaries are several times as large as the text, so this bounds a
    task's memory whatever the length of the texts.
    """
    for batch in batches:
        rows = batch.num_rows
        step = max(1, int(rows * max_bytes / max(batch.column(column).nbytes, 1)))
        at = 0
        while at < rows:
            part = batch.slice(at, step)
            while part.num_rows > 1 and part.column(column).nbytes > 2 * max_bytes:
                part = part.slice(0, part.num_rows // 2)
            yield part
            at += part.num_rows
