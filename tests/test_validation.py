"""Validation rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from policyflow.functions.cleaning import canonical_digits, parse_amount, parse_date, parse_int, variant_key
from policyflow.operators import quarantine
from policyflow.operators.quarantine import held_lines, sort_out
from policyflow.operators.validate import clean_feed, feed_rejects, validate_feed
from policyflow.plans.feed_queries import date_columns
from policyflow.specs import FEED_COLUMNS, FEED_SCHEMA
from tests.test_loads import BASE

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _feed(spark, *overrides):
    rows = []
    for o in overrides:
        r = dict(BASE)
        r.update(o)
        rows.append(("policy_feed_2024-01-01.csv", T0, *[r[c] for c in FEED_COLUMNS]))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_dates(spark):
    df = spark.createDataFrame([(v,) for v in ["7/4/2023", "07/04/2023", "2/30/2023", "2023-07-04",
                                                "12/31/9999", " 7/4/2023", "7/4/23", None]], "v string")
    got = [r.d for r in df.select(parse_date(F.col("v")).alias("d")).collect()]
    d = dt.date(2023, 7, 4)
    assert got == [d, d, None, d, dt.date(9999, 12, 31), None, None, None]


def test_whole_numbers_and_amounts(spark):
    df = spark.createDataFrame([(v,) for v in ["00123", "42.0", "42.5", "AB1", "0", "000", "99999999999",
                                                "$12.00", "12.345", "7.5"]], "v string")
    rows = df.select(parse_int(F.col("v")).alias("i"), canonical_digits(F.col("v")).alias("c"),
                     parse_amount(F.col("v")).alias("a")).collect()
    assert [r.i for r in rows] == [123, 42, None, None, 0, 0, None, None, None, None]
    assert [r.c for r in rows][:6] == ["123", "42", None, None, "0", "0"]
    assert [r.a for r in rows][-4:] == [Decimal("99999999999.00"), None, None, Decimal("7.50")]


def test_null_tokens_apostrophes_and_commas(spark):
    feed = _feed(spark, {"insured_address": "NA"}, {"insured_address": "None"},
                 {"insured_address": "Buchanan, Apt 2"}, {"insured_name": "O'Neil"},
                 {"insured_address": " NA "}, {"insured_address": "'"})
    rows = clean_feed(feed).collect()
    assert [r.insured_address for r in rows[:3]] == [None, None, "Buchanan, Apt 2"]
    assert rows[3].insured_name == "ONeil"
    assert rows[4].insured_address == " NA "      # not a token: nothing is trimmed
    assert rows[5].insured_address == ""          # apostrophes go after the token check


def test_reject_reasons(spark):
    feed = _feed(spark, {"policy_number": "PN-1", "claim_date": "N/A"}, {"insured_age": "forty"},
                 {"premium_amount": "$10.00"}, {"policy_end_date": "2/31/2023"}, {})
    rej = sorted((r.policy_number, r.column_name, r.reason, r.raw_value) for r in feed_rejects(feed).collect())
    assert rej == [
        ("100", "insured_age", "type", "forty"),
        ("100", "policy_end_date", "type", "2/31/2023"),
        ("100", "premium_amount", "type", "$10.00"),
        ("PN-1", "claim_date", "null", "N/A"),
        ("PN-1", "policy_number", "type", "PN-1"),
    ]
    assert clean_feed(feed).count() == 1


def test_date_column_detection(spark):
    def detect(values):
        feed = _feed(spark, *[{"claim_date": v} for v in values])
        return {r.column_name: (r.is_date, r.bad_values) for r in date_columns(feed).collect()}["claim_date"]

    assert detect(["7/4/2023", "07/04/2023", "2/30/2023"]) == (True, 0)
    assert detect(["7/4/2023", None]) == (False, 1)
    assert detect(["7/4/2023", "2023-07-04"]) == (False, 1)
    empty = _feed(spark, {}).limit(0)
    assert {r.column_name: r.is_date for r in date_columns(empty).collect()}["claim_date"] is False


def test_variant_key(spark):
    df = spark.createDataFrame([("  O'Neil   Smith ",), ("oneil smith",), ("ÉLAN",)], "v string")
    assert [r.k for r in df.select(variant_key(F.col("v")).alias("k")).collect()] == [
        "oneil smith", "oneil smith", "élan"]


def test_only_held_lines_keep_their_delivered_text(spark, tmp_dir):
    feed = _feed(spark, {}, {"policy_number": "7", "insured_name": "Ann Other", "agent_email": "x@example.com"},
                 {"policy_number": "7", "insured_name": "Ann Third", "agent_email": "x@example.com"},
                 {"policy_number": "junk", "insured_name": "Ann Fourth", "agent_email": "y@example.com"})
    kept = sort_out(feed, f"{tmp_dir}/load")
    assert [r.insured_name for r in kept.collect()] == [BASE["insured_name"]]
    held = {r.insured_name: [(x.column_name, x.reason) for x in r.reasons]
            for r in held_lines(spark, f"{tmp_dir}/load").collect()}
    assert held == {"Ann Other": [("policy_number", "conflict")], "Ann Third": [("policy_number", "conflict")],
                    "Ann Fourth": [("policy_number", "type")]}
    lines = spark.read.parquet(f"{tmp_dir}/load/lines")
    assert lines.filter("NOT held AND _line IS NOT NULL").count() == 0


@pytest.mark.parametrize("few", [1_000_000, -1])
def test_lines_held_back_give_their_delivered_text(spark, tmp_dir, monkeypatch, few):
    monkeypatch.setattr(quarantine, "FEW", few)
    # Made-up lines: texts that typing changes, in lines that disagree about one policy.
    odd = {"policy_number": "007.0", "insured_name": "O'Neil", "insured_address": "NA", "agent_email": "x@example.com"}
    feed = _feed(spark, {}, odd, {**odd, "insured_name": "Ann Third"})
    kept = sort_out(feed, f"{tmp_dir}/load")
    assert [r.insured_name for r in kept.collect()] == [BASE["insured_name"]]
    held = held_lines(spark, f"{tmp_dir}/load")
    wanted = feed.filter("policy_number = '007.0'").select(*held.columns[:-1])
    assert sorted(map(str, held.drop("reasons").collect())) == sorted(map(str, wanted.collect()))
    if few > 0:  # usable lines are not written a second time
        assert spark.read.parquet(f"{tmp_dir}/load/lines").count() == 2


def test_delivered_lines_are_cleaned_without_slow_translation(spark):
    plan = validate_feed(_feed(spark, {}))._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan
