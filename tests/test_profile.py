"""Profiles, sketches and samples against exact computations."""

from __future__ import annotations

import collections
import math
import os

import numpy as np

from policyflow.operators.profile import amount_quantile_table, column_profile, sample_rows, top_agents
from policyflow.sources.tables import read_feed, read_tables
from policyflow.specs import FEED_COLUMNS, NULL_TOKENS


def test_column_profile_counts_are_exact(spark, sf_dir):
    feed = read_feed(spark, sf_dir)
    got = {(r.file_name, r.column_name): r for r in column_profile(feed).collect()}
    rows = [r.asDict() for r in feed.collect()]
    for c in FEED_COLUMNS[:6]:
        per_file = collections.defaultdict(list)
        for r in rows:
            per_file[r["file_name"]].append(r[c])
        for f, vals in per_file.items():
            g = got[(f, c)]
            assert g.rows == len(vals)
            assert g.nulls == sum(v is None for v in vals)
            assert g.null_tokens == sum(v in NULL_TOKENS for v in vals if v is not None)
            exact = len({v for v in vals if v is not None})
            assert abs(g.distinct_approx - exact) <= max(1, 0.05 * exact)


def test_top_agents_are_exact_counts(spark, sf_dir):
    feed = read_feed(spark, sf_dir)
    counts = collections.Counter(r.agent_email for r in feed.select("agent_email").collect() if r.agent_email)
    got = [(r.agent_email, r.rows_approx) for r in top_agents(feed, 5).collect()]
    assert len(got) == 5
    assert all(counts[e] == n for e, n in got)
    assert got[-1][1] >= sorted(counts.values(), reverse=True)[4]


def test_sample_is_reproducible_and_sized(spark, data_root):
    feed = read_feed(spark, os.path.join(data_root, "sf0.01"))
    a = sorted(map(tuple, sample_rows(feed, 0.1, 3).collect()), key=repr)
    b = sorted(map(tuple, sample_rows(feed.repartition(7), 0.1, 3).collect()), key=repr)
    assert a == b
    n = feed.count()
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    c = sample_rows(feed, 0.1, 4).count()
    assert c != len(a) or sorted(map(tuple, sample_rows(feed, 0.1, 4).collect()), key=repr) != a


def test_quantiles_within_rank_tolerance(spark, data_root):
    tables = read_tables(spark, os.path.join(data_root, "sf0.01"))
    got = amount_quantile_table(tables).collect()
    pol = {r.id: r.policy_type for r in tables["policies"].collect()}
    groups = collections.defaultdict(list)
    for t, m in (("premium", "premium_amount"), ("claims", "claim_amount")):
        for r in tables[t].collect():
            if r.policy_id in pol and r[m] is not None:
                groups[(pol[r.policy_id], m)].append(float(r[m]))
    assert {(r.policy_type, r.measure) for r in got} == set(groups)
    for r in got:
        vals = np.sort(np.array(groups[(r.policy_type, r.measure)]))
        assert r.n == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            lo = np.searchsorted(vals, float(v), "left")
            hi = np.searchsorted(vals, float(v), "right")
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1
