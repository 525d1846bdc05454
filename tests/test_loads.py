"""Loads: the set-based batch equals loading deliveries one at a time."""

from __future__ import annotations

import copy
import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from policyflow.operators.validate import clean_feed
from policyflow.plans.loads import delivery_order, plan_load
from policyflow.session import settings
from policyflow.specs import FEED_COLUMNS, FEED_SCHEMA, TABLE_SCHEMAS, TABLES

from tests import brute_force

TS0 = dt.datetime(2023, 12, 1, 8, 0, 0)

# Invented people, agents and policies, made up for this test.
BASE = {
    "policy_number": "100", "policy_start_date": "1/5/2023", "policy_end_date": "1/5/2024",
    "policy_type": "Auto", "insured_name": "Ann Lee", "insured_gender": "Female", "insured_age": "41",
    "insured_address": "1 Elm St, Apt 2", "insured_city": "Springfield", "insured_state": "Oregon",
    "insured_postal_code": "01234", "insured_country": "Nowhere", "insurance_company": "Acme Mutual",
    "agent_name": "Al Agent", "agent_email": "a1@example.com", "agent_phone": "555-0101",
    "premium_amount": "100.00", "deductible_amount": "500", "coverage_limit": "1000.00",
    "claim_date": "3/1/2023", "claim_amount": "50.50", "claim_description": "hail", "claim_status": "Open",
    "payment_status": "Paid", "payment_date": "4/2/2023", "payment_amount": "100.00",
    "payment_method": "Card",
}

D1 = ("policy_feed_2024-01-01.csv", dt.datetime(2024, 1, 1, 15, 0, 0))
D2 = ("policy_feed_2024-01-02.csv", dt.datetime(2024, 1, 4, 10, 0, 0))   # late: arrives after D3
D3 = ("policy_feed_2024-01-03.csv", dt.datetime(2024, 1, 3, 9, 0, 0))


def row(delivery, **kw):
    r = dict(BASE)
    r.update(kw)
    return (delivery[0], delivery[1], *[r[c] for c in FEED_COLUMNS])


def feed_rows():
    return [
        # D1: insured city changes for a stored policy
        row(D1, insured_city="Shelbyville"),
        # a new policy, person with an apostrophe, new agent; an exact repeat line
        row(D1, policy_number="300", insured_name="Bob O'Neil", agent_email="a2@example.com",
            agent_name="Bea Broker", insured_postal_code="NA"),
        row(D1, policy_number="300", insured_name="Bob O'Neil", agent_email="a2@example.com",
            agent_name="Bea Broker", insured_postal_code="NA"),
        # NULL insured name (a null token) matches the stored NULL-name person
        row(D1, policy_number="400", insured_name="N/A", insured_age="42.0"),
        # two versions of one policy in one delivery: both quarantined
        row(D1, policy_number="500", insured_name="Eve", policy_end_date="1/5/2025"),
        row(D1, policy_number="00500", insured_name="Eve", policy_end_date="1/6/2025"),
        # an invalid line
        row(D1, policy_number="PN-9"),
        # a name stored twice: both stored rows are updated
        row(D1, policy_number="200", insured_name="Dup Name", insured_age="60"),
        # D3 (second by arrival): renewal type and agent phone change, new policy of a duplicate name
        row(D3, policy_number="300", insured_name="Bob ONeil", agent_email="a2@example.com",
            agent_name="Bea Broker", insured_postal_code="NA", policy_type="RENEWED", agent_phone="555-0000"),
        row(D3, policy_number="600", insured_name="Dup Name", insured_age="60"),
        row(D3, policy_number="0100.0", insured_city="Shelbyville", payment_amount="1.00"),
        # D2 (third by arrival): type back, a new person with no postal code
        row(D2, policy_number="300", insured_name="Bob ONeil", agent_email="a2@example.com",
            agent_name="Bea Broker", insured_postal_code="NA", agent_phone="555-0000"),
        row(D2, policy_number="700", insured_name="Cara", insured_postal_code="", agent_email="a1@example.com"),
        row(D2, policy_number="", insured_name="Nobody"),
    ]


def stored_rows():
    d = dt.date
    return {
        "insured": [
            ("s-i1", "Ann Lee", "Female", 41, "1 Elm St, Apt 2", "Springfield", "Oregon", 1234, "Nowhere",
             "Acme Mutual", TS0, TS0),
            ("s-i2b", "Dup Name", "Female", 41, "1 Elm St, Apt 2", "Springfield", "Oregon", 1234, "Nowhere",
             "Acme Mutual", TS0, TS0),
            ("s-i2a", "Dup Name", "Female", 59, "1 Elm St, Apt 2", "Springfield", "Oregon", 1234, "Nowhere",
             "Acme Mutual", TS0, TS0),
            ("s-i3", None, "Female", 42, "1 Elm St, Apt 2", "Springfield", "Oregon", 1234, "Nowhere",
             "Acme Mutual", TS0, TS0),
            ("s-i4", "Untouched", None, None, None, None, None, None, None, None, TS0, TS0),
        ],
        "agents": [("s-a1", "Al Agent", "a1@example.com", "555-0101", TS0, TS0)],
        "policies": [
            ("s-p1", "100", d(2023, 1, 5), d(2024, 1, 5), "Auto", "s-i1", "s-a1", TS0, TS0),
            ("s-p2b", "200", d(2023, 1, 5), d(2024, 1, 5), "Auto", "s-i2a", "s-a1", TS0, TS0),
            ("s-p2a", "200", d(2023, 1, 5), d(2024, 1, 5), "Auto", "s-i2a", "s-a1", TS0, TS0),
        ],
        "payments": [("s-y1", "s-p1", "Paid", d(2023, 4, 2), Decimal("100.00"), "Card", TS0, TS0)],
        "claims": [("s-c1", "s-p1", d(2023, 3, 1), Decimal("50.50"), "hail", "Open", TS0, TS0),
                   ("s-c2", "s-p2a", d(2023, 3, 1), Decimal("50.50"), "hail", "Open", TS0, TS0)],
        "premium": [],
    }


@pytest.fixture(scope="module")
def case(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    stored = {t: spark.createDataFrame(rows, TABLE_SCHEMAS[t]) for t, rows in stored_rows().items()}
    return feed, stored


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


def _brute(spark, feed):
    tables = {t: [dict(zip(TABLE_SCHEMAS[t].names, r)) for r in rows] for t, rows in stored_rows().items()}
    clean = _as_dicts(clean_feed(feed))
    raw = _as_dicts(feed)
    logs = {}
    for d in delivery_order(feed):
        rows = [r for r in clean if r["file_name"] == d.file_name]
        n_raw = sum(1 for r in raw if r["file_name"] == d.file_name)
        ts = d.received_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        logs[d.file_name] = brute_force.load_one(tables, rows, ts, n_raw)
    return tables, logs


def _key(t, r):
    names = TABLE_SCHEMAS[t].names
    if t in ("payments", "claims", "premium"):
        names = [n for n in names if n != "id"]
    return tuple(str(r[n]) for n in names)


def _same_tables(spark_tables, brute_tables):
    for t in TABLES:
        got = sorted(_key(t, r) for r in spark_tables[t])
        want = sorted(_key(t, r) for r in brute_tables[t])
        assert got == want, t
        ids = [r["id"] for r in spark_tables[t]]
        assert len(ids) == len(set(ids)), t


def _spark_tables(plan):
    return {t: _as_dicts(plan.next_table(t)) for t in TABLES}


def test_one_batch_equals_deliveries_one_at_a_time(spark, case, tmp_dir):
    feed, stored = case
    want_tables, want_logs = _brute(spark, feed)
    applied = plan_load(stored, feed, f"{tmp_dir}/stage")
    _same_tables(_spark_tables(applied), want_tables)
    got_logs = {}
    for r in applied.log.collect():
        got_logs.setdefault(r.file_name, {})[r.table_name] = (r.inserted, r.updated)
    assert got_logs == want_logs


def test_new_ids_are_uuids_and_reproducible(spark, case, tmp_dir):
    feed, stored = case
    a = _spark_tables(plan_load(stored, feed, f"{tmp_dir}/a"))
    b = _spark_tables(plan_load(stored, feed.repartition(5), f"{tmp_dir}/b"))
    for t in TABLES:
        assert sorted(r["id"] for r in a[t]) == sorted(r["id"] for r in b[t])
        for r in a[t]:
            assert r["id"].startswith("s-") or re.fullmatch(
                r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r["id"])
    assert brute_force.name_id("insured", "Cara") in {r["id"] for r in a["insured"]}


def test_each_match_key_is_shuffled_once(spark, case, tmp_dir):
    from policyflow.plans import apply
    from policyflow.plans.loads import version_numbers
    feed, stored = case
    clean_feed(feed).write.parquet(f"{tmp_dir}/clean")
    kept = apply.in_order(spark.read.parquet(f"{tmp_dir}/clean"), version_numbers(spark, delivery_order(feed)))
    versions = kept.select("file_name", "version", "run_ts", apply.INSURED.key, *apply.INSURED.compared)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        plan = apply.dimension_changes(stored["insured"], versions, apply.INSURED)._jdf.queryExecution().executedPlan().toString()
    # The deliveries' rows, their keys and the stored rows.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 4


def test_a_load_writes_only_the_rows_it_changes(spark, case, sf_dir, tmp_dir):
    from policyflow.sources.tables import read_tables
    plan = plan_load(read_tables(spark, sf_dir), case[0], tmp_dir)
    # One row for each changed row, none for those the deliveries do not name.
    assert plan.changes.groupBy("version", "table_name", F.coalesce(*[f"{t}.id" for t in TABLES])).count().filter(
        "count > 1").isEmpty()
    assert plan.changes.count() < 40
