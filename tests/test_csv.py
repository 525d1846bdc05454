"""Delimited text round trips values exactly."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from policyflow.sources.csv import WRITE_OPTIONS, read_delimited, read_feed_csv, write_delimited
from policyflow.specs import FEED_COLUMNS, TABLE_SCHEMAS

# Made-up awkward values for the test: separators, quotes, line breaks, outer spaces, Unicode.
AWKWARD = ["a,b", "pipe|inside", 'say "hi"', "two\nlines", "  outer  ", "Ñandú ☂", "", None, "NA"]


def test_feed_csv_round_trip_by_header_name(spark, tmp_dir):
    rows = [tuple(v if i % 3 == 0 else f"{c}-{i}" for c in FEED_COLUMNS) for i, v in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS))
    landing = f"{tmp_dir}/landing"
    write_delimited(df.select(*reversed(FEED_COLUMNS)).coalesce(1), landing, sep=",")
    got = read_feed_csv(spark, landing)
    assert got.columns == ["file_name", *FEED_COLUMNS]
    back = sorted((tuple(r)[1:] for r in got.collect()), key=repr)
    want = sorted(rows, key=repr)
    # An empty text and a missing value are told apart: "" is quoted, NULL is an empty field.
    assert back == want


def test_each_feed_file_is_bound_by_its_own_header(spark, tmp_dir):
    rows = [tuple(f"{c}-{i}" for c in FEED_COLUMNS) for i in range(2)]
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS)
    landing = f"{tmp_dir}/mixed orders"
    for row, columns in zip(rows, (FEED_COLUMNS, [*reversed(FEED_COLUMNS), "note"])):
        df = spark.createDataFrame([row], schema).withColumn("note", F.lit("extra")).select(*columns)
        df.coalesce(1).write.mode("append").options(**WRITE_OPTIONS).csv(landing)
    assert sorted(tuple(r)[1:] for r in read_feed_csv(spark, landing).collect()) == rows

    df.drop("insured_name").coalesce(1).write.mode("append").options(**WRITE_OPTIONS).csv(landing)
    with pytest.raises(ValueError, match="insured_name"):
        read_feed_csv(spark, landing)


def test_export_round_trip_typed(spark, tmp_dir):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    rows = [(f"id-{i}", v, "F", 41, v, "City", None, 1234, "Country", "Co", ts, ts)
            for i, v in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["insured"])
    write_delimited(df, f"{tmp_dir}/out")
    back = read_delimited(spark, f"{tmp_dir}/out", TABLE_SCHEMAS["insured"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_amounts_keep_two_places(spark, tmp_dir):
    rows = [("p1", "x", Decimal("10.50"), Decimal("0.00"), Decimal("1000.00"),
             dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["premium"])
    write_delimited(df, f"{tmp_dir}/p")
    lines = spark.read.text(f"{tmp_dir}/p").collect()
    body = [r.value for r in lines if not r.value.startswith("id|")]
    assert body == ["p1|x|10.50|0.00|1000.00|2024-01-01 00:00:00|2024-01-01 00:00:00"]
