import hashlib
import random
from collections import defaultdict

import pytest

from policyflow.llm import queries

SCHEMA = "conv_id long, turn int, role string, text string, depth string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def by_walking(conversations):
    """The same rows from plain Python: {conv_id: [(role, text)]} in, a set of tuples out."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    rows = set()
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        leaves = sum(totals[c][0] for c in children[node]) or 1
        totals[node] = (leaves, own + sum(totals[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def check(table, conversations, turnless=(), block=1024):
    # Made-up turns; the extra column has a name that the trie uses itself.
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    members = table([(c,) for c in turnless], "conv_id long") if turnless else None
    got = queries.shared_prefixes(table(rows, SCHEMA), members, block).select(*COLUMNS).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == by_walking(conversations | {c: [] for c in turnless})


# Small blocks make the tour cross many borders.
@pytest.mark.parametrize("block", [4, 1024])
def test_as_by_walking(table, block):
    draw = random.Random(6)
    turn = lambda: (draw.choice(["user", "assistant"]), " ".join(["word"] * draw.randrange(3)))
    check(table, {draw.randrange(-500, 10_000): [turn() for _ in range(draw.randrange(1, 7))] for _ in range(150)},
          turnless=(20_001, -7_000), block=block)


def test_one_conversation_many_times_and_a_long_one(table):
    hot = [("user", "same words here"), ("assistant", "same answer")]
    check(table, {c: hot for c in range(60)} | {70: hot * 30, 71: hot[:1]}, block=16)


def test_odd_rows(table):
    rows = [(1, None, None, "a", None), (1, 0, "", None, None), (2, 0, "", "a", None), (2, 1, None, "", None),
            (None, 0, "user", "lost", None), (3, 0, "user", "long " * 200_000, None)]
    got = {(r.conv_id, r.depth): r for r in queries.shared_prefixes(table(rows, SCHEMA)).collect()}
    assert set(got) == {(1, 0), (1, 1), (1, 2), (3, 1)}
    assert got[1, 2].n_convs == 2 and got[1, 0].saved_tokens == 1 and got[1, 0].n_leaves == 2
    assert queries.shared_prefixes(table([], SCHEMA)).count() == 0
    assert queries.shared_prefixes(table([], SCHEMA), table([(5,)], "conv_id long")).collect()[0].n_convs == 1
