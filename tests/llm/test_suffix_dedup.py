import random

import numpy as np
import pytest

from policyflow.llm.suffix_dedup import common_prefixes, remove_repeated_bytes, suffix_array


def brute_force(docs, length):
    first, out = {}, {}
    data = {i: (t or "").encode() for i, t in docs}
    for i in sorted(data):
        gone = bytearray(len(data[i]))
        for a in range(len(data[i]) - length + 1):
            if first.setdefault(data[i][a:a + length], (i, a)) != (i, a):
                gone[a:a + length] = b"\x01" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(gone), sum(gone), spans, bytes(b for b, g in zip(data[i], gone) if not g))
    return out


def collected(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


@pytest.mark.parametrize("length", [8, 33, 100])
def test_matches_brute_force(table, word_list, length):
    draw = random.Random(length)
    text = lambda n: " ".join(draw.choice(word_list + ["é", "ß", "日本"]) for _ in range(n))
    passages = [text(draw.randint(length // 6, length)) for _ in range(6)]
    docs = [(i * 3 % 61, "".join(draw.choice(passages) if draw.random() < 0.4 else text(draw.randint(0, 40))
                                 for _ in range(5))) for i in range(60)]
    docs += [(100, docs[0][1]), (101, docs[0][1]), (102, "ab" * 300), (103, "b" * length), (104, "b" * (length - 1))]
    docs += [(105, ""), (106, None), (107, "x"), (108, "b" * 3 * length)]
    for options in ({}, {"most": 3}):  # few strings are common here unless the bound is low
        assert collected(remove_repeated_bytes(table(docs, "doc_id long, text string"), length=length, **options)) \
            == brute_force(docs, length)


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(3)
    for size in (1, 7, 8, 9, 300):
        data = draw.integers(97, 99, size, dtype=np.uint8)
        text = data.tobytes()
        order = suffix_array(data)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        shared = [0] + [next((k for k in range(size) if text[a + k:a + k + 1] != text[b + k:b + k + 1]
                              or a + k >= size or b + k >= size), size) for a, b in zip(order, order[1:])]
        assert common_prefixes(data, order, 20).tolist() == [min(s, 20) for s in shared]


def test_odd_tables(table):
    schema = "anchor string, doc_id long, text string, at int"
    assert remove_repeated_bytes(table([], schema)).count() == 0
    text = "0123456789" * 3 + "".join(map(str, range(100, 150)))
    rows = [("x", 1, text, 1), (None, None, text, None), (None, 2, text, None)]
    got = sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in remove_repeated_bytes(table(rows, schema)).collect())
    assert got == [(0, 0, 0), (1, 0, 0), (2, len(text), 1)]


def test_whole_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    assert collected(remove_repeated_bytes(docs)) == brute_force([tuple(r) for r in docs.collect()], 100)
