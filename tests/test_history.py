"""Histories and alternative outcomes, against rows written by hand."""

import datetime as dt

import pytest

from policyflow.plans import history
from policyflow.specs import FEED_SCHEMA, TABLE_SCHEMAS

from tests.test_loads import D1, D2, D3, TS0, row, stored_rows

# Made-up deliveries: D2 is for an earlier day than D3 but arrives after it.
FEED = [
    row(D1, policy_type="Auto", insured_city="Shelbyville"),
    row(D3, policy_type="Home", insured_city="Capital City", agent_phone="555-0909"),
    row(D2, policy_type="Life", insured_city="Shelbyville"),
    row(D2, policy_number="900", insured_name="Only Late"),
]
T1, T2, T3 = (d[1] for d in (D1, D3, D2))


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, FEED_SCHEMA)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("base"))
    for t, rows in stored_rows().items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[t]).write.parquet(f"{folder}/{t}.parquet")
    spark.createDataFrame(FEED, FEED_SCHEMA).write.parquet(f"{folder}/policy_feed.parquet")
    return folder


def test_policy_history(spark, base, tmp_dir):
    rows = history.policy_history(spark, base, f"{tmp_dir}/history").collect()
    first = sorted((r.valid_from, r.policy_type, r.insured_name, r.valid_to) for r in rows if r.policy_number == "100")
    assert first == [(TS0, "Auto", "Ann Lee", T2), (T2, "Home", "Ann Lee", T3), (T3, "Life", "Ann Lee", None)]
    assert [(r.valid_from, r.valid_to, r.agent_email) for r in rows if r.policy_number == "900"] == [
        (T3, None, "a1@example.com")]
    assert sorted((r.id, r.valid_to) for r in rows if r.policy_number == "200") == [("s-p2a", None), ("s-p2b", None)]
    cities = spark.read.parquet(f"{tmp_dir}/history/insured").filter("insured_name = 'Ann Lee'").orderBy("valid_from")
    assert [(r.insured_city, r.valid_to) for r in cities.collect()] == [
        ("Springfield", T1), ("Shelbyville", T2), ("Capital City", T3), ("Shelbyville", None)]
    phones = spark.read.parquet(f"{tmp_dir}/history/agents").orderBy("valid_from").collect()
    assert [(r.agent_phone, r.valid_to) for r in phones] == [("555-0101", T2), ("555-0909", T3), ("555-0101", None)]


def test_late_overwrites(spark, base):
    assert sorted(map(tuple, history.late_overwrites(spark, base).collect())) == [
        ("agents", "a1@example.com", "agent_phone", "555-0101", "555-0909"),
        ("insured", "Ann Lee", "insured_city", "Shelbyville", "Capital City"),
        ("policies", "100", "policy_type", "Life", "Home"),
    ]


def test_names_are_looked_up_only_for_rows_that_differ(spark, base, monkeypatch):
    looked_up, with_names = [], history._with_names
    monkeypatch.setattr(history, "_with_names", lambda rows, tables: looked_up.append(rows.count()) or with_names(rows, tables))
    history.late_overwrites(spark, base)
    assert looked_up == [1, 1]  # the late delivery's new policy is the same in either order
