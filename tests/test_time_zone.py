"""Audit times and arrival dates do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from policyflow.functions.cleaning import utc_wall_clock
from policyflow.plans import feed_queries, loads


def test_results_equal_under_another_session_zone(spark, sf_dir):
    before = sorted(map(tuple, loads.load_insured(spark, sf_dir).collect()))
    late = sorted(map(tuple, feed_queries.late_deliveries(spark, sf_dir).select("file_name", "days_late").collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, loads.load_insured(spark, sf_dir).collect()))
        late2 = sorted(map(tuple, feed_queries.late_deliveries(spark, sf_dir)
                           .select("file_name", "days_late").collect()))
        one = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert one.select(utc_wall_clock(F.col("t")).alias("w")).collect()[0].w == dt.datetime(2024, 1, 1, 23, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before
    assert late2 == late
