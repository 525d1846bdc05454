import hashlib
import re

from policyflow.llm.exact_dedup import exact_duplicates


def brute_force(docs):
    text = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in docs}
    groups = {}
    for i, t in text.items():
        groups.setdefault(t, []).append(i)
    return {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in text.items()}


def collected(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_matches_brute_force_with_frequent_and_rare_groups(table):
    docs = [(i, "a very common text" if i % 3 == 0 else f"text {i % 40}") for i in range(300)]
    docs += [(900, "x  y"), (901, "x\ty"), (902, "x y"), (903, " x y"), (904, "x y"), (905, None), (906, ""),
             (907, "\n"), (908, "é\r\nü"), (909, "é ü")]
    frame = table(docs, "doc_id long, text string")
    assert collected(exact_duplicates(frame)) == brute_force(docs)
    # With two frequent texts at most, the others take the ordinary way.
    assert collected(exact_duplicates(frame, frequent=2, tracked=64)) == brute_force(docs)


def test_odd_tables(table):
    schema = "digest string, doc_id long, text string"
    assert exact_duplicates(table([], schema)).count() == 0
    rows = exact_duplicates(table([("d", 1, "a"), ("d", 1, "a"), (None, None, "a"), ("d", 2, "b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in rows) == [
        (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True)]
