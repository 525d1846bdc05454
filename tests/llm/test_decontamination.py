from policyflow.llm.decontamination import contaminated

ITEMS = [
    (1, "Anna buys 12 apples for 3 dollars and gives Ben 4 of them. How many apples does Anna have left today?"),
    (2, "What is the capital city of the country that lies between the two great rivers of the old world?"),
    (3, "Too short"), (4, None), (5, ""),
]
FILLER = "nothing to see in this plain stretch of words that says little and ends soon"


def found(table, docs, items=ITEMS, **options):
    rows = contaminated(table(docs, "doc_id long, text string"), table(items, "item_id long, text string"),
                        **options).collect()
    return {r.doc_id: (r["items"], round(r.share, 2)) for r in rows}


def test_finds_copies_and_changed_parameters(table):
    docs = [
        (10, f"{FILLER} {ITEMS[0][1]} {FILLER}"),
        (11, f"{FILLER}\n" + ITEMS[0][1].replace("Anna", "Carla").replace("Ben", "Dora").replace("12", "57")
         .replace("dollars", "euros")),
        (12, FILLER), (13, None), (14, ""), (15, "Too short"),
        (16, ITEMS[1][1].upper() + " " + ITEMS[0][1]),
        (17, " ".join(ITEMS[1][1].split()[:9])),
    ]
    got = found(table, docs)
    assert set(got) == {10, 11, 16}
    assert got[10][0] == got[11][0] == [1] and got[16][0] == [1, 2]
    assert found(table, docs, max_broadcast_windows=0) == got


def test_values_must_fit_together(table):
    # One name of the item stands for two different ones here, so it is another question.
    text = ITEMS[0][1].replace("Anna buys", "Carla buys").replace("does Anna", "does Emil")
    assert found(table, [(1, text)]) == {}


def test_values_with_separators_and_longer_names(table):
    changed = ITEMS[0][1].replace("12", "1,200").replace("3 dollars", "2.50 dollars")
    docs = [(1, changed), (2, changed.replace("Anna", "Carla Maria Lee", 1).replace("Anna", "Carla")),
            (3, f"{FILLER}. Yesterday {changed}")]
    assert {i: items for i, (items, _) in found(table, docs).items()} == {1: [1], 2: [1], 3: [1]}


def test_changed_ordinary_words(table):
    one, two = ITEMS[0][1].replace("gives", "hands"), ITEMS[1][1].replace("lies", "is").replace("great", "long")
    more = two.replace("city", "town").replace("country", "land").replace("between", "by")
    assert found(table, [(1, one), (2, two), (3, more)]) == {1: ([1], 0.95), 2: ([2], 0.89)}


def test_odd_tables(table):
    assert found(table, []) == {} and found(table, [(1, ITEMS[0][1])], items=[]) == {}
    rows = [(1, ITEMS[0][1], "x", 1)] * 2 + [(None, ITEMS[0][1], None, None)]
    docs = table(rows, "doc_id long, text string, item string, h int")
    got = contaminated(docs, table(ITEMS * 2, "item_id long, text string")).collect()
    assert [(r.doc_id, r["items"]) for r in got] == [(1, [1])]
