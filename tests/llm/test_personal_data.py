import random
import re

from policyflow.llm import personal_data
from policyflow.llm.personal_data import find_personal_data, luhn

# All names, addresses and numbers in this file are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_base_spans_match_the_patterns():
    draw = random.Random(3)
    parts = ["a@b.c", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-0199", "+", "(", "é", "x-1@y.z-w",
             "5", "-", " ", "0007.08", "@q", "_%", "4111-1111-1111-1111", "+49 30 1234"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
        assert personal_data.scan(text)[0] == plain_search(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 150_000, "@" * 300_000, "+1" + " " * 300_000,
                 "a" * 300_000 + " @", "1 " * 150_000 + "a", "(1" * 150_000):
        personal_data.scan(text)


def test_context_finds_what_no_pattern_describes(table):
    docs = [(i, f"please call +1 (555) 010-{1000 + i} now") for i in range(40)]
    docs += [(100 + i, f"ring mobile +44{7000000 + i} today") for i in range(40)]
    docs += [(200, "ring mobile +44990 today"), (201, "room 12345 is free"), (202, None), (203, "")]
    got = {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.found])
           for r in find_personal_data(table(docs, "doc_id long, text string")).collect()}
    assert len(got) == len(docs)
    assert got[0] == ([("phone", 12, 29)], []) and got[201] == got[202] == got[203] == ([], [])
    assert got[200] == ([], [("phone", 12, 18)])


def test_context_finds_other_ways_of_writing(table):
    docs = [(i, f"her phone: +1 (555) 010-{1000 + i} at home") for i in range(40)]
    docs += [(50 + i, f"order no. {7300000 + 7 * i} at home") for i in range(40)]
    new = ["555 010 7788", "(555) 010-7789", "5550107790", "0555/0107791"]
    docs += [(100 + i, f"my phone {number}, or write") for i, number in enumerate(new)]
    docs += [(200, "my order 555 010 7788, or write"), (201, "phone 1234 5678 9012 3456 7890 1")]
    got = {r.doc_id: [tuple(s) for s in r.found]
           for r in find_personal_data(table(docs, "doc_id long, text string")).collect()}
    assert {i: spans for i, spans in got.items() if spans} \
        == {100 + i: [("phone", 9, 9 + len(number))] for i, number in enumerate(new)}


def test_context_finds_long_identifiers(table):
    long = "ü" * 90 + "@localhost"
    docs = [(i, f"write to {'x' * 70}{i}@example.com soon") for i in range(12)] + [(100, f"write to {long} soon")]
    got = {r.doc_id: [tuple(s) for s in r.found]
           for r in find_personal_data(table(docs, "doc_id long, text string")).collect()}
    assert got == {i: [] for i in range(12)} | {100: [("email", 9, 9 + len(long))]}


def test_odd_tables(table):
    schema = "seen string, doc_id long, text string, base int"
    assert find_personal_data(table([], schema)).count() == 0
    rows = [("x", 1, "a@b.c", 1), ("x", 1, "a@b.c", 1), (None, None, "a@b.c", None)]
    assert [len(r.base) for r in find_personal_data(table(rows, schema)).collect()] == [1, 1, 1]
