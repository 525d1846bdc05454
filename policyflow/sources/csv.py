"""Delimited text in and out.

Feed files are comma-separated with a header; values may hold commas, quotes
(doubled inside quotes), line breaks, outer spaces and any Unicode text, and a
missing value is an empty unquoted field.  Exports are '|'-separated with the
same quoting.  Both directions switch off Spark's default backslash escaping
and whitespace trimming, which would change values.

Reading with `multiLine` (needed for line breaks inside values) makes each
file one split; deliveries are one file per business day, so parallelism
comes from the number of files.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow.specs import FEED_COLUMNS, FEED_CSV_SCHEMA

# On read, an unquoted empty field is reported as `nullValue` and a quoted
# empty field ("") as `emptyValue`; Spark then turns values equal to
# `nullValue` into NULL.  A NUL character as `nullValue` keeps the two apart,
# so NULL and empty text both survive a round trip.
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under `path`, those with the same header line together.

    Only one row per distinct header, with its file names, reaches the driver.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value")
    headers = lines.filter("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [[unquote(f) for f in r.files] for r in groups.orderBy("header").collect()]


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Feed CSV files under `path` as all-string rows with file_name, columns bound by header name.

    Each file is bound by its own header, so files may differ in column order
    and carry further columns.  Every column is read as text (no inference).  A
    file that lacks one of the 27 feed columns is an error.
    """
    parts = []
    for files in _files_by_header(spark, path):
        header = spark.read.options(**READ_OPTIONS).csv(files[0]).schema
        missing = [c for c in FEED_COLUMNS if c not in header.names]
        if missing:
            raise ValueError(f"{files[0]} lacks columns: {missing}")
        raw = spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").schema(header).csv(files)
        parts.append(raw.select(
            F.col("_metadata.file_name").alias("file_name"),
            *[F.col(f"`{c}`").cast("string").alias(c) for c in FEED_CSV_SCHEMA.names]))
    if not parts:
        raise ValueError(f"no feed file under {path}")
    return reduce(DataFrame.unionByName, parts)


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write `df` as delimited text files with a header into the new folder `path`."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Read delimited files written by `write_delimited` and cast them to `schema` by header name."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.options(**READ_OPTIONS).option("sep", sep).option("enforceSchema", "false")
           .schema(text).csv(path))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
