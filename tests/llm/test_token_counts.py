import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from policyflow.llm import bpe, token_counts


@pytest.fixture(scope="module")
def own():
    return Tokenizer.from_file(bpe.default_vocabulary())


def check(own, texts, **options):
    counter = token_counts.WordCounter(token_counts.load(bpe.default_vocabulary()), **options)
    for part in (texts, texts[::-1]):  # the second time from what it remembers
        sizes, tokens = counter.count(pa.array(part, pa.string()))
        assert sizes.tolist() == [len((t or "").encode()) for t in part]
        assert tokens.tolist() == [len(own.encode(t or "", add_special_tokens=False).ids) for t in part]


def test_odd_texts(own):
    # Invented texts with rare letters, special strings and long runs.
    check(own, ["", None, " ", "<|endoftext|> a<|startoftext|>b <|x", "<|endoftext|><|endoftext|>", "x<|endoftext|>́e",
                "ΑΣ Σ ΑΣΣ İstanbul ẞ ſ", "I'Ll don't 'S x's 12 ½ ² ٣", "a\x1cb \x85 a b c É é",
                "a" * 3000, "ab" * 500, "aaaaa aaaa aaa", "!!!!???...", "日本語 テスト 한국어 ﬁ 😀😀 👩‍👩‍👧"])


def test_random_words_and_characters(own):
    draw = random.Random(4)
    check(own, ["".join(draw.choice("aeinothersxé'3. \n") for _ in range(draw.randrange(1, 40))) for _ in range(3000)])
    point = lambda: chr(draw.choice([draw.randrange(1, 0xD800), draw.randrange(0xE000, 0x1FFFF)]))
    check(own, ["".join(point() for _ in range(draw.randrange(1, 12))) for _ in range(5000)])


def test_forgets_words_when_there_are_many(own):
    check(own, ["one two three four", "two five", "one one"], max_known=3)


def test_one_row_per_row(spark, sf_dir, table, own):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, bpe.default_vocabulary()).collect()}
    assert got == {r.doc_id: len(own.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    odd = table([("i", None, None, 1), ("i", 1, "a b", None), ("i", 1, "a b", None), ("i", 2, "word " * 300_000, 0)],
                "ids string, doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(odd, bpe.default_vocabulary())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got.collect()) == [
        (0, 0, 0), (1, 3, 2), (1, 3, 2), (2, 1_500_000, 300_000)]
    assert token_counts.count_tokens(odd.limit(0), bpe.default_vocabulary()).count() == 0
