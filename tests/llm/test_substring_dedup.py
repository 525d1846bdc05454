import hashlib
import random
import re

import pytest

from policyflow.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, length):
    words = {i: WORD.findall(t or "") for i, t in docs}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][a:a + length]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for a in range(len(w) - length + 1):
            if first[tuple(w[a:a + length])] < i:
                gone.update(range(a, a + length))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def collected(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in df.collect()}


@pytest.mark.parametrize("length", [2, 7, 50])
def test_matches_brute_force(table, word_list, length):
    draw = random.Random(length)
    passages = [[draw.choice(word_list) for _ in range(draw.randint(length - 1, 3 * length))] for _ in range(6)]
    docs = []
    for i in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.4 else
                 [draw.choice(word_list) for _ in range(draw.randint(0, 2 * length))] for _ in range(5)]
        docs.append((i * 3 % 61, draw.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    docs += [(100, docs[0][1]), (101, docs[0][1]), (102, "é " * 120), (103, "é " * 130)]
    docs += [(104, ""), (105, None), (106, "  \n "), (107, "one")]
    found = remove_repeated_passages(table(docs, "doc_id long, text string"), length=length)
    assert collected(found) == brute_force(docs, length)


def test_repeats_inside_one_document_stay(table):
    text = " ".join(["again and"] * 100)
    found = remove_repeated_passages(table([(1, text)], "doc_id long, text string"))
    assert collected(found) == {1: (200, 0, text)}


def test_odd_tables(table):
    schema = "halves string, doc_id long, text string, at int"
    assert remove_repeated_passages(table([], schema)).count() == 0
    text = " ".join(map(str, range(60)))
    rows = [("x", 1, text, 1), ("x", 1, text, 1), (None, None, text, None), (None, 2, text + "\n", None)]
    found = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(table(rows, schema)).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 60)]


def test_whole_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    digest = lambda found: {k: (*v[:2], hashlib.sha256(v[2].encode()).hexdigest()) for k, v in found.items()}
    assert digest(collected(remove_repeated_passages(docs))) == digest(brute_force(
        [tuple(r) for r in docs.collect()], 50))
