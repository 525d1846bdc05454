"""Grouping insured records by person, against a plain-Python grouping."""

from __future__ import annotations

import datetime as dt

from policyflow.operators.validate import clean_feed
from policyflow.plans.feed_queries import person_groups
from policyflow.specs import TABLE_SCHEMAS
from tests.test_validation import _feed

T0 = dt.datetime(2024, 1, 1)


def test_person_groups(spark):
    # Invented people, made up for this test.
    stored = spark.createDataFrame([
        ("i1", "Mary O'Hara", "Female", 40, "1 Elm St", "A", None, None, None, None, T0, T0),
        ("i2", "Mary O'Hara", "Female", 52, "9 Oak Rd", "B", None, None, None, None, T0, T0),
        ("i3", None, "Male", 30, "1 Elm St", "A", None, None, None, None, T0, T0),
    ], TABLE_SCHEMAS["insured"])
    feed = _feed(spark,
                 {"insured_name": "mary  ohara", "insured_gender": "Female", "insured_address": "1 ELM ST "},
                 {"insured_name": "Mary OHara", "insured_gender": "female", "insured_address": "1 Elm St",
                  "insured_age": "41"},
                 {"insured_name": "NA", "insured_gender": "Male", "insured_address": "1 Elm St"})
    rows = person_groups(stored, clean_feed(feed)).collect()
    by_person = {}
    for r in rows:
        by_person.setdefault(r.person_id, []).append(r)
    sizes = sorted(len(v) for v in by_person.values())
    # i1 with both feed spellings; i2 (other address) alone; the two unnamed records alone each.
    assert sizes == [1, 1, 1, 3]
    big = next(v for v in by_person.values() if len(v) == 3)
    assert {r.record_id for r in big if r.source == "insured"} == {"i1"}
    assert all(r.records == 3 and r.spellings == 3 for r in big)


def test_missing_attributes_and_accents(spark):
    # Invented people, made up for this test.
    people = [
        ("full", "José Pérez", "Male", "1 Elm St"),
        ("no gender", "Jose Perez", None, "1 elm st"),
        ("no address", "JOSE\u0301 PEREZ", "Male", ""),
        ("name only", "jose perez", None, None),
        ("first home", "Ann Lee", "Female", "2 Oak Rd"),
        ("second home", "Ann Lee", "Female", "3 Oak Rd"),
        ("either", "Ann Lee", "Female", None),
    ]
    stored = spark.createDataFrame([(i, name, gender, 40, address, "A", None, None, None, None, T0, T0)
                                    for i, name, gender, address in people], TABLE_SCHEMAS["insured"])
    by_person = {}
    for r in person_groups(stored, clean_feed(_feed(spark, {}))).filter("source = 'insured'").collect():
        by_person.setdefault(r.person_id, set()).add(r.record_id)
    assert sorted(map(sorted, by_person.values())) == [
        ["either"], ["first home"], ["full", "name only", "no address", "no gender"], ["second home"]]
