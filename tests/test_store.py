import datetime

import pytest
from pyspark.sql import functions as F

from policyflow.functions import cleaning


def test_values_must_match_to_their_last_character(spark):
    rows = spark.createDataFrame([("42\n", "7/4/2023\n"), ("42", "7/4/2023")], "n string, d string")
    got = rows.select(F.col("n").rlike(cleaning.INT_PATTERN), F.col("d").rlike(cleaning.US_DATE_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(False, False), (True, True)]


def test_utc_wall_clock_in_a_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(cleaning.utc_wall_clock(F.timestamp_seconds(F.lit(1710037800)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == datetime.datetime(2024, 3, 10, 2, 30)
