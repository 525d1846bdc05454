import random
import re

import numpy as np
import pyarrow as pa
import pytest

from policyflow.llm import similar_sets, similarity_join
from policyflow.llm.components import component_labels
from policyflow.llm.similarity_join import similar_documents


def shingle_set(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + length]) for i in range(max(len(words) - length + 1, 1))} if words else set()


def brute_force(docs, length, percent):
    sets = {i: shingle_set(t, length) for i, t in docs}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def near_copies(word_list, draw, n=150):
    base = [[draw.choice(word_list) for _ in range(draw.randint(30, 120))] for _ in range(8)]
    docs = []
    for i in range(n):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = draw.choice(word_list)
        docs.append((i * 7 % 997, " ".join(words)))
    return docs


def collected(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80)])
def test_matches_brute_force(table, word_list, length, percent):
    docs = near_copies(word_list, random.Random(length))
    docs += [(2000, None), (2001, ""), (2002, " \n"), (2003, "Two Words"), (2004, "two  words"), (2005, "two"), (2006, docs[0][1].upper())]
    found = similar_documents(table(docs, "doc_id long, text string"), length=length, percent=percent)
    assert collected(found) == brute_force(docs, length, percent)


def test_unlike_texts_are_not_chained_into_one_region(table, word_list, monkeypatch):
    # Each invented text begins with the second half of the one before, so neighbours share keys but are not similar.
    draw = random.Random(4)
    words = [draw.choice(word_list) + str(i) for i in range(30 * 302)]
    docs = [(i, " ".join(words[30 * i:30 * i + 60])) for i in range(300)]
    seen = []
    monkeypatch.setattr(similarity_join, "links", lambda members, *rest: seen.append(members) or similar_sets.links(members, *rest))
    found = collected(similar_documents(table(docs, "doc_id long, text string"), length=4, percent=85))
    assert found == {i: (57, i) for i in range(300)}
    assert seen[0].count() == 0


def test_divided_regions_lose_no_link(table, word_list):
    docs = near_copies(word_list, random.Random(1), 200)
    frame = table([(0, *d) for d in docs], "region long, node long, text string")
    want = {k: v[1] for k, v in brute_force(docs, 5, 80).items()}
    for most, levels in ((1000, 3), (40, 3), (20, 0)):
        edges = similar_sets.links(frame, similar_sets.word_shingles(5), 80, most=most, levels=levels)
        got = {r.node: r.component for r in component_labels(edges).collect()}
        assert {k: got.get(k, k) for k in want} == want


def test_texts_all_alike_are_not_copied_again_at_each_level(table, word_list, monkeypatch):
    # Invented copies of one text with two words changed in each: every pivot is near to all of them.
    draw = random.Random(6)
    base, docs = [draw.choice(word_list) + str(i) for i in range(100)], []
    for i in range(200):
        words = list(base)
        for _ in range(2):
            words[draw.randrange(100)] = f"changed{draw.random()}"
        docs.append((0, i, " ".join(words)))
    members = []

    def staged(df, purpose, write=similar_sets.staged):
        written = write(df, purpose)
        if purpose == "region-members":
            members.append(written.count())
        return written

    monkeypatch.setattr(similar_sets, "staged", staged)
    frame = table(docs, "region long, node long, text string")
    edges = similar_sets.links(frame, similar_sets.word_shingles(4), 85, most=50)
    got = {r.node: r.component for r in component_labels(edges).collect()}
    want = brute_force([d[1:] for d in docs], 4, 85)
    assert {i: got.get(i, i) for i in want} == {i: v[1] for i, v in want.items()}
    assert sum(members) <= 2 * len(docs)


def test_texts_unlike_all_pivots_come_out_once(table, word_list):
    draw = random.Random(8)
    docs = [(0, i, " ".join(draw.choice(word_list) for _ in range(30))) for i in range(300)]
    parts = similar_sets.divide(table(docs, "region long, node long, text string"), similar_sets.word_shingles(5), 80)
    assert parts.count() <= 300 + 8 and parts.select("node").distinct().count() == 300


def test_sketches_tie_only_rows_that_agree(table):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 256, (5, 64), dtype=np.uint8)
    rows = np.repeat(centres, 30, axis=0)
    for row in rows:  # near copies of five invented sketches, all under one key
        row[draw.integers(0, 64, 10)] = draw.integers(0, 256, 10)
    def sign(texts):
        nodes = np.array([int(t) for t in texts.to_pylist()], dtype=np.uint64)
        keys = np.column_stack([np.full(len(nodes), 7), 1000 + nodes]).astype(np.uint64) << np.uint64(16)
        return nodes, keys, rows[nodes.astype(int)]

    texts = table([(str(i),) for i in range(len(rows))], "text string")
    for most, filtered in ((4000, 1000), (20, 1000), (4000, 0)):
        regions = similar_sets.sketched_regions(texts, sign, 0.55, most, filtered)
        got = {r.node: r.region for r in regions.collect()}
        assert got == {i: i // 30 * 30 for i in range(150)}


def test_keys_of_one_node_do_not_pass_the_filter(table):
    draw = np.random.default_rng(5)
    keys = draw.integers(0, 2**48, 4000, dtype=np.uint64) << np.uint64(16)
    # The first 1,000 keys belong to two nodes, the others to one, some of them twice.
    marked = np.concatenate([similar_sets.marked_keys(np.full(len(k), node, dtype=np.uint64), k[:, None]) for node, k in (
        (1, keys), (2, keys[:1000]), (1, keys[:2000]))])
    marked.sort()
    batches = [pa.RecordBatch.from_arrays([pa.array(part)], ["marked"]) for part in np.array_split(marked, 700)]
    shared = np.unique(np.concatenate([b.column(0).to_numpy() for b in similar_sets.shared_keys(iter(batches))]))
    assert shared.tolist() == np.sort(keys[:1000].view(np.int64)).tolist()
    words, size = similar_sets.key_filter(table([(int(k),) for k in shared], "key long"), len(shared))
    passed = similar_sets.may_contain(words, size, keys.view(np.int64))
    assert passed[:1000].all() and passed[1000:].sum() < 30


def test_components_of_paths_and_stars(table):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(300, 200), (200, 300), (7, 7)]
    got = {r.node: r.component for r in component_labels(table(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}
    assert component_labels(table([], "a long, b long")).count() == 0


def test_odd_tables(table):
    schema = "node string, doc_id long, text string, region int"
    assert similar_documents(table([], schema)).count() == 0
    rows = [("x", 1, "a b c d e f", 1), ("x", 1, "a b c d e f", 1), (None, None, "a b c d e f", None), (None, 3, "z", None)]
    got = sorted((r.doc_id or 0, r.component_id) for r in similar_documents(table(rows, schema)).collect())
    assert got == [(0, 1), (1, 1), (1, 1), (3, 3)]


def test_short_rows_are_one_shingle():
    values, bounds = similar_sets.word_shingles(4)(pa.array(["a b", "a b c d", None, "a b c d e"]))
    assert bounds.tolist() == [0, 1, 2, 2, 4] and len(np.unique(values)) == 3


def test_keys_travel_packed_by_range(monkeypatch):
    draw = np.random.default_rng(6)
    parts = [draw.integers(-2**63, 2**63, n) for n in (500, 0, 900, 40)]
    parts.append(parts[0][:100])
    monkeypatch.setattr(similar_sets, "_PACKED", 1000)
    packed = pa.Table.from_batches(similar_sets.packed_keys(iter(parts), 3))
    # A row for each range and each time that 1,000 keys were there, not one for each key.
    assert packed.num_rows == 16
    got = [b.column(0).to_numpy() for b in similar_sets.unpacked_keys(iter(packed.sort_by("range").to_batches()))]
    assert np.concatenate(got).tolist() == np.unique(np.concatenate(parts)).tolist()
