import random

import pyarrow as pa
from tokenizers import Tokenizer

from policyflow.llm import bpe


def expected(texts):
    own = Tokenizer.from_file(bpe.default_vocabulary())
    ids = [own.encode(t or "", add_special_tokens=False).ids for t in texts]
    return ids, [own.decode(i, skip_special_tokens=False) for i in ids]


def check(texts):
    pieces = bpe.load(bpe.default_vocabulary())
    ids = pieces.encode(pa.array(texts, pa.string()))
    assert (ids.to_pylist(), pieces.decode(ids).to_pylist()) == expected(texts)


def test_odd_texts():
    check(["", None, "<|endoftext|> a<|startoftext|>b <|x", "ΑΣ Σ ΑΣΣ İstanbul ẞ ſ", "I'Ll don't 'S x's 12 ½ ² ٣",
           "a\x1cb \x85  É é", "a" * 3000, "ab" * 500, "!!!!???...", "日本語 テスト 한국어 ﬁ 😀😀 👩‍👩‍👧"])


def test_letters_of_every_script():
    # All characters but surrogates, some not assigned; each inside a word and before a capital.
    every = [chr(i) for i in [*range(1, 0xD800), *range(0xE000, 0x32000), *range(0xE0000, 0xE0200)]]
    check(["".join(f"a{c}B {c} " for c in every[i:i + 500]) for i in range(0, len(every), 500)])


def test_random_words():
    draw = random.Random(2)
    check(["".join(draw.choice("aeinothersxé'3. ") for _ in range(draw.randrange(1, 40))) for _ in range(4000)])


def test_forgets_words_when_there_are_many():
    pieces = bpe.WordPieces(bpe.default_vocabulary(), max_cached_words=3)
    for texts in (["one two three four"], ["two five"], ["one one"]):
        ids = pieces.encode(pa.array(texts))
        assert ids.to_pylist() == expected(texts)[0]


def test_documents_round_trip(spark, sf_dir, table):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = bpe.encode_documents(docs, bpe.default_vocabulary()).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    assert ([list(r.ids) for r in rows], [r.decoded for r in rows]) == expected([text[r.doc_id] for r in rows])
    odd = table([("i", None, None, 1), ("i", 1, "a", None), ("i", 1, "a", None)], "ids string, doc_id long, text string, id int")
    got = bpe.encode_documents(odd, bpe.default_vocabulary()).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in got) == [(0, ""), (1, "a</w>"), (1, "a</w>")]
    assert bpe.encode_documents(odd.limit(0), bpe.default_vocabulary()).count() == 0
