"""Every job with a reference statement returns exactly its rows (sf0.01 and the odd tables)."""

from __future__ import annotations

import os

import pytest

from policyflow.operators import checks
from policyflow.plans import feed_queries, loads, report
from policyflow.plans.reference_sql import BY_QUERY
from policyflow.sources import catalog

from tests.compare import duck, rows_of_duck, rows_of_spark

JOBS = {
    "clean_feed": feed_queries.clean_feed,
    "feed_rejects": feed_queries.feed_rejects,
    "duplicate_feed_rows": feed_queries.duplicate_feed_rows,
    "conflicting_match_keys": feed_queries.conflicting_match_keys,
    "key_variants": feed_queries.key_variants,
    "late_deliveries": feed_queries.late_deliveries,
    "delivery_quality": feed_queries.delivery_quality,
    "policy_delivery_history": feed_queries.policy_delivery_history,
    "latest_feed_version": feed_queries.latest_feed_version,
    "stable_ids": feed_queries.stable_ids,
    "detect_date_columns": feed_queries.detect_date_columns,
    "resolve_foreign_keys": feed_queries.resolve_foreign_keys,
    "reconcile_policies": feed_queries.reconcile_policies,
    "policies_absent_from_feed": feed_queries.policies_absent_from_feed,
    "ignored_child_amendments": feed_queries.ignored_child_amendments,
    "policy_report": report.policy_report,
    "policy_report_as_published": report.policy_report_as_published,
    "end_date_filter": report.end_date_filter,
    "policy_child_counts": report.policy_child_counts,
    "policies_missing_children": report.policies_missing_children,
    "policy_detail": report.policy_detail,
    "insured_policy_counts": report.insured_policy_counts,
    "agent_policy_counts": report.agent_policy_counts,
    "claims_in_period": report.claims_in_period,
    "payments_in_period": report.payments_in_period,
    "policy_lookup": report.policy_lookup,
    "check_not_null": checks.check_not_null,
    "check_unique": checks.check_unique,
    "check_foreign_keys": checks.check_foreign_keys,
    "integrity_report": checks.integrity_report,
    "changed_columns": loads.changed_columns,
    "load_insured": loads.load_insured,
    "load_agents": loads.load_agents,
    "load_policy": loads.load_policy,
    "load_payments": loads.load_payments,
    "load_claims": loads.load_claims,
    "load_premium": loads.load_premium,
    "change_set": loads.change_set,
    "daily_load": loads.daily_load,
    "first_load": loads.first_load,
    "delimited_export": catalog.delimited_export,
    "policy_report_export": catalog.policy_report_export,
}

CASES = [(name, folder) for folder in ("sf0.01", "odd") for name in JOBS if name in BY_QUERY]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    want = rows_of_duck(duck(path), BY_QUERY[name])
    got = rows_of_spark(JOBS[name](spark, path))
    assert len(got) == len(want)
    assert got == want
