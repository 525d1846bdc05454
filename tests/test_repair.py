"""Repairs of small made-up tables, and what the totals of stored policies come to."""

import datetime as dt
from decimal import Decimal

import pytest

from policyflow.plans import report
from policyflow.sources import catalog
from policyflow.specs import TABLE_SCHEMAS

from tests.test_loads import TS0

NOW = dt.datetime(2024, 5, 1)
D = dt.date


def person(i, name, company="Acme"):
    return (i, name, None, 40, None, None, None, None, None, company, TS0, TS0)


def policy(i, number, insured, agent="a1", kind="Auto", start=D(2023, 1, 31), end=D(2023, 3, 2)):
    return (i, number, start, end, kind, insured, agent, TS0, TS0)


ROWS = {
    "insured": [person("i2", "Ann"), person("i1", "Ann", "Zenith"), person("i3", None), person("i4", None)],
    "agents": [("a1", "Al", "al@example.com", None, TS0, TS0), ("a2", "Al", "al@example.com", None, TS0, TS0),
               ("a3", "Bo", None, None, TS0, TS0)],
    "policies": [policy("p2", "7", "i2", "a2"), policy("p1", "7", "i1"), policy("p3", "8", "i3", kind=None),
                 policy("p4", "9", "gone"), policy("p5", "10", "i4", "a3"), policy("p6", "11", "i2")],
    "payments": [("y1", "p2", None, D(2023, 1, 1), None, None, TS0, TS0), ("y2", "p3", None, D(2023, 1, 1), None, None, TS0, TS0),
                 ("y3", "p1", None, None, None, None, TS0, TS0)],
    "claims": [(f"c{i}", p, D(2023, 1, 1), amount, None, None, TS0, TS0) for i, (p, amount) in enumerate(
        [("p1", Decimal(10)), ("p1", Decimal(5)), ("p2", None), ("none", Decimal(99))])],
    "premium": [(f"m{i}", p, Decimal(amount), None, None, TS0, TS0) for i, (p, amount) in enumerate(
        [("p1", 20), ("p1", 20), ("p1", 20), ("p6", 0)])],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {t: spark.createDataFrame(rows, TABLE_SCHEMAS[t]) for t, rows in ROWS.items()}


def test_claims_to_premium_counts_each_row_once(tables):
    got = {(r.insurance_company, r.policy_type): (r.policies, r.premium_total, r.claims_total, r.ratio)
           for r in report.build_claims_to_premium(tables).collect()}
    assert got == {
        ("Zenith", "Auto"): (1, 60, 15, 0.25), ("Acme", "Auto"): (3, 0, 0, None), ("Acme", None): (1, 0, 0, None),
        (None, "Auto"): (1, 0, 0, None)}


def test_earned_premium(spark, tables):
    rows = [policy("p1", "1", None), policy("p6", "2", None, end=D(2020, 1, 1)), policy("p7", "3", None, end=None)]
    got = report.build_earned_premium({**tables, "policies": spark.createDataFrame(rows, TABLE_SCHEMAS["policies"])})
    # 30 days at 2.00 each: one in January, 28 in February, one in March.
    assert {r.month: (r.policies, round(r.earned, 9)) for r in got.collect()} == {
        D(2023, 1, 1): (2, 2.0), D(2023, 2, 1): (1, 56.0), D(2023, 3, 1): (1, 2.0)}


def test_append_by_column_name(spark, tmp_dir):
    spark.sql(f"CREATE DATABASE append_test LOCATION '{tmp_dir}/append'")
    add = lambda rows, schema: catalog.append_rows(spark, "append_test.t", spark.createDataFrame(rows, schema))
    try:
        add([("x", 1)], "a string, b int")
        add([(2, ""), (2, "")], "b long, a string")
        add([(None,)], "A string")
        want = [("", 2), ("", 2), ("x", 1), (None, None)]
        read = lambda: sorted(map(tuple, spark.table("append_test.t").collect()), key=lambda r: (r[0] is None, r))
        assert read() == want and spark.table("append_test.t").schema.simpleString() == "struct<a:string,b:int>"
        with pytest.raises(ValueError, match="no column c"):
            add([("x", 1)], "a string, c int")
        with pytest.raises(Exception):  # the last value is no int, so none of the rows is added
            add([("y", "1")] * 50 + [("y", "one")], "a string, b string")
        add([], "a string, b int")
        assert read() == want
    finally:
        spark.sql("DROP DATABASE append_test CASCADE")
