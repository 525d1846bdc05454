"""Looking up stored policies by number."""

from __future__ import annotations

import os

from policyflow.plans.report import policy_lookup

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_numbers_are_canonicalised_and_reach_the_scan(spark):
    number = spark.read.parquet(f"{DATA}/policies.parquet").selectExpr("min(policy_number)").first()[0]
    found = policy_lookup(spark, DATA, (f"00{number}", f"{number}.0", f"{number}.5", f"PN-{number}", f"{number}\n", None))
    assert {r.policy_number for r in found.collect()} == {number}
    assert f"EqualTo(policy_number,{number})" in found._jdf.queryExecution().toString()
    several = policy_lookup(spark, DATA, (number, "12"))
    assert "PushedFilters: [In(policy_number" in several._jdf.queryExecution().toString()


def test_no_whole_number_finds_nothing(spark):
    assert policy_lookup(spark, DATA, ()).count() == 0
    assert policy_lookup(spark, DATA, ("x", "1.5", "")).count() == 0
