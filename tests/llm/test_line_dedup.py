import random

from policyflow.llm.line_dedup import remove_repeated_lines


def shingle_set(line, length):
    return {line[i:i + length] for i in range(max(len(line) - length + 1, 1))}


def brute_force(docs, length=5, percent=80):
    lines = [(i, k, line) for i, t in sorted(docs) if t is not None for k, line in enumerate(t.split("\n")) if line.strip()]
    sets = [shingle_set(x[2], length) for x in lines]
    root = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    gone = {x[:2] for n, x in enumerate(lines) if root[n] != n}
    return {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone)
            for i, t in docs}


def test_matches_brute_force(table, word_list):
    draw = random.Random(4)
    base = [" ".join(draw.choice(word_list + ["né", "ß"]) for _ in range(draw.randint(1, 60))) for _ in range(15)]

    def line():
        words = draw.choice(base).split()
        if draw.random() < 0.5:
            words[draw.randrange(len(words))] = draw.choice(word_list)
        return " ".join(words)

    docs = [(i * 3 % 61, "\n".join(draw.choice([line(), line(), "", "  "]) for _ in range(5))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "end\n"), (104, "end"), (105, docs[0][1])]
    rows = remove_repeated_lines(table(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == brute_force(docs)
    for r in rows:
        before = dict(docs)[r.doc_id]
        assert r.n_lines == (0 if before is None else before.count("\n") + 1)


def test_lines_of_ordinary_length_with_one_change(table):
    line = "Copyright 2019-{} The Example Authors, all rights reserved by us."
    docs = [(1, line.format(2023) + "\nfirst"), (2, line.format(2024) + "\nother")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(table(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: "other"}


def test_odd_tables(table):
    schema = "line string, doc_id long, text string, region int"
    assert remove_repeated_lines(table([], schema)).count() == 0
    rows = [("x", 1, "a line\nb", 1), (None, None, "a line\nb", None), (None, 2, "a line\nc", None)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(table(rows, schema)).collect()}
    assert got == {1: "a line\nb", None: "a line\nb", 2: "c"}


def test_very_long_line(table):
    line = " ".join(map(str, range(100_000))) + " "
    rows = [(1, line + "one"), (2, line + "two"), (3, "other")]
    got = {r.doc_id: r.n_removed for r in remove_repeated_lines(table(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 1, 3: 0}
