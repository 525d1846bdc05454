import os

import numpy as np
import pyarrow as pa

from policyflow.llm import quality


def test_margin_equals_the_sum_over_all_pairs():
    draw = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.3, draw.normal(size=quality.SIZE), draw.normal(size=(quality.SIZE, 4)))
    bounds, index, value = quality.features(pa.array(["some words and Some more, 12!", "", None, "x"]), np.array([30, 0, 0, 1]))
    got = model.margins(bounds, index, value)
    for i in range(4):
        x = list(zip(index[bounds[i]:bounds[i + 1]], value[bounds[i]:bounds[i + 1]]))
        pairs = sum(model.factors[a] @ model.factors[b] * va * vb for k, (a, va) in enumerate(x) for b, vb in x[:k])
        assert np.isclose(got[i], 0.3 + sum(model.weights[a] * v for a, v in x) + pairs)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels.filter(~quality.held_out()))
    rows = (quality.score(docs, model).join(labels, "doc_id").filter(quality.held_out())
            .select("score", "quality").collect())
    right = np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows])
    assert len(rows) > 80 and right >= 0.95


def test_odd_tables(table):
    rows = [("q", 1, "good words here", 0.1), ("q", 1, "good words here", 0.1), (None, None, None, None), (None, 2, "", None)]
    docs = table(rows, "label string, doc_id long, text string, score double")
    labels = table([(1, 1), (2, 0), (None, 1), (2, None)], "doc_id long, quality int")
    scored = quality.score(docs, quality.train(docs, labels)).collect()
    assert len(scored) == 4 and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in quality.score(docs, quality.train(docs, labels.limit(0))).collect()} == {0.5}
    assert quality.score(docs.limit(0), quality.train(docs, labels)).count() == 0
