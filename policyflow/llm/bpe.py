"""Byte-pair encoding of whole texts by dynamic programming over prefixes.

Every prefix of a word has exactly one last token in its encoding: the token
that ends there and is compatible with the last token of what precedes it.
Two neighbours are compatible when no merge across their border would have
happened before both were complete.  So one pass over the prefixes finds the
encoding, and back-pointers read it out.  Many words are encoded together as
numpy arrays; each task keeps the words it has seen.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from policyflow.llm.staging import slices

_END = "</w>"
_NEVER = np.int64(2**62)
# Characters cut into words in one call.
_CHUNK = 1 << 20


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others take the letters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class _Table:
    """A map from whole numbers to whole numbers that looks up many keys at once."""

    def __init__(self, entries: dict[int, int]):
        keys, values = (np.array(list(x), dtype=np.int64) for x in (entries.keys(), entries.values()))
        self.shift = np.uint64(64 - int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << int(64 - self.shift), -1, dtype=np.int64)
        self.values = np.full(len(self.keys), -1, dtype=np.int64)
        left, at = np.arange(len(keys)), self._slots(keys)
        while len(left):  # one key takes a slot, the others go on to the next
            free = np.flatnonzero(self.keys[at] == -1)
            slots, first = np.unique(at[free], return_index=True)
            taken = free[first]
            self.keys[slots], self.values[slots] = keys[left[taken]], values[left[taken]]
            left, at = np.delete(left, taken), (np.delete(at, taken) + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for those that the map lacks."""
        at = self._slots(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.values[at], -1)
        left = np.flatnonzero((found != keys) & (found != -1))
        at = at[left]
        while len(left):
            at = (at + 1) % len(self.keys)
            found = self.keys[at]
            hit = found == keys[left]
            out[left[hit]] = self.values[at[hit]]
            go = ~hit & (found != -1)
            left, at = left[go], at[go]
        return out


class _Runs:
    """Runs of numbers of different lengths, one after another in one array."""

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        self.values, self.counts = values, counts
        self.begins = np.cumsum(counts) - counts

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.__init__(np.concatenate([self.values, values]), np.concatenate([self.counts, counts]))

    def take(self, chosen: np.ndarray) -> np.ndarray:
        """The chosen runs, joined in that order."""
        sizes = self.counts[chosen]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.begins[chosen] - (ends - sizes), sizes)
        return self.values[np.arange(len(shift)) + shift]


class WordPieces:
    """A vocabulary with word ends (a `tokenizers` JSON file), ready to encode and decode.

    Symbols are bytes, with 256 added for the last byte of a word.  What counts as a
    letter, and its lower case, is left to the file's own rules.
    """

    def __init__(self, path: str, max_cached_words: int = 600_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.rules = Tokenizer.from_file(path)
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        names = [""] * self.size
        for text, i in [*vocab.items(), *self.special.items()]:
            names[i] = text
        self.names = pa.array(names)
        self.numbers = pa.array([str(i) for i in range(self.size)])

        letters = {c: b for b, c in enumerate(_byte_letters())}
        symbols = {}
        for text, i in vocab.items():
            body = text.removesuffix(_END)
            if body and text not in self.special and all(c in letters for c in body):
                symbols[i] = [letters[c] for c in body]
                symbols[i][-1] += 256 * (body != text)
        # How each token was made: the rank of its merge and its two parts.
        self.rank = np.full(self.size, -1, dtype=np.int64)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        pairs = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            left, right, made = vocab[a], vocab[b], vocab[a + b]
            pairs.setdefault(left * self.size + right, rank)
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, left, right
        self.pairs = _Table(pairs)

        # A trie of the reversed tokens: it walks back from a prefix's end and
        # meets every token that is a suffix of the prefix.
        edges, token_at, usable = {}, [-1], self._reachable(symbols)
        for i, text in symbols.items():
            node = 0
            for s in reversed(text):
                key = node * 512 + s
                if key not in edges:
                    edges[key] = len(token_at)
                    token_at.append(-1)
                node = edges[key]
            if i in usable:
                token_at[node] = i
        self.edges = _Table(edges)
        self.token_at = np.array(token_at, dtype=np.int64)
        self.width = np.ones(self.size, dtype=np.int64)
        for i, text in symbols.items():
            self.width[i] = len(text)
        self.max_cached_words = max_cached_words
        self._forget()

    def _forget(self) -> None:
        self.known = {text: n for n, text in enumerate(self.special)}
        self.runs = _Runs(np.array(list(self.special.values()), dtype=np.int32),
                          np.ones(len(self.special), dtype=np.int64))

    def _reachable(self, symbols: dict[int, list[int]]) -> set[int]:
        """Tokens that encoding their own text gives: their parts stay apart until they merge."""
        made = np.array([i for i in symbols if self.rank[i] >= 0], dtype=np.int64)
        made = made[np.argsort(self.rank[made])]
        whole = self._compatible(self.left[made], self.right[made], 2 * self.rank[made])
        good = {i for i in symbols if self.rank[i] < 0}
        for i, ok in zip(made.tolist(), whole.tolist()):
            if ok and int(self.left[i]) in good and int(self.right[i]) in good:
                good.add(i)
        return good

    def _compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether each a stays apart from the b behind it, up to the time `limit`.

        Looks back in time from the finished tokens: the younger of the two
        border pieces is taken apart, and a merge of the two pieces must not come
        before that piece was made.  Times are doubled ranks: of equal merges the
        left one comes first, so it wins over a b made at the same rank.
        """
        ok = np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        limit = np.full(len(a), _NEVER) if limit is None else limit
        while len(live):
            merge = self.pairs.get(a * self.size + b)
            clash = (merge >= 0) & (2 * merge < limit)
            ok[live[clash]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~clash & ((ra >= 0) | (rb >= 0))
            live, a, b, ra, rb = live[go], a[go], b[go], ra[go], rb[go]
            first = ra > rb
            limit = np.where(first, 2 * ra, 2 * rb + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return ok

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and how many each word has."""
        text = [w.encode() for w in words]
        size = np.array([len(w) for w in text], dtype=np.int64)
        ends = np.cumsum(size)
        starts = ends - size
        codes = np.frombuffer(b"".join(text), dtype=np.uint8).astype(np.int64)
        codes[ends - 1] += 256
        last = np.full(len(codes), -1, dtype=np.int64)
        order = np.argsort(-size, kind="stable")
        counts = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), side="right")
        for i, n in enumerate(counts):  # all prefixes of i + 1 symbols
            begin = starts[order[:n]]
            at, back = begin + i, begin + i
            node = np.zeros(n, dtype=np.int64)
            while len(at):
                node = self.edges.get(node * 512 + codes[back])
                token = np.where(node >= 0, self.token_at[node], -1)
                test = np.flatnonzero((token >= 0) & (back > begin))
                good = (token >= 0) & (back == begin)
                before = last[back[test] - 1]
                good[test] = self._compatible(before, token[test])
                last[at[good]] = token[good]
                go = ~good & (node >= 0) & (back > begin)
                at, back, node, begin = at[go], back[go] - 1, node[go], begin[go]
        chosen = np.zeros(len(codes), dtype=bool)
        at, begin = ends - 1, starts
        while len(at):
            chosen[at] = True
            at = at - self.width[last[at]]
            go = at >= begin
            at, begin = at[go], begin[go]
        marks = np.concatenate([[0], np.cumsum(chosen)])
        return last[chosen], marks[ends] - marks[starts]

    def _chunks(self, text: str) -> list[str]:
        """A text cut at spaces, which no word crosses; special tokens stand alone."""
        out, at = [], 0
        for m in self.special_pattern.finditer(text) if "<|" in text else ():
            out += text[at:m.start()].split(" ")
            out.append(m.group())
            at = m.end()
        return out + text[at:].split(" ")

    def _words(self, chunks: list[str]) -> Iterator[list[str]]:
        """The normalised words of each chunk, a list for each."""
        begin = size = 0
        for end, chunk in enumerate(chunks, 1):
            size += len(chunk) + 1
            if size < _CHUNK and end < len(chunks):
                continue
            part = [self.rules.normalizer.normalize_str(c) for c in chunks[begin:end]]
            text = "\n".join(part)  # normalised chunks have no line breaks
            found = [[] for _ in part]
            spans = [span for _, span in self.rules.pre_tokenizer.pre_tokenize_str(text)]
            owners = np.searchsorted(np.cumsum([len(c) + 1 for c in part]), [a for a, _ in spans], side="right")
            for owner, (a, b) in zip(owners.tolist(), spans):
                found[owner].append(text[a:b])
            yield from found
            begin, size = end, 0

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks not seen before and remember them."""
        words, numbers, counts = {}, [], []
        other = self._words([c for c in chunks if not c.isascii()])
        for chunk in chunks:
            found = self.pattern.findall(chunk.lower()) if chunk.isascii() else next(other)
            counts.append(len(found))
            numbers += [words.setdefault(w, len(words)) for w in found]
        tokens, sizes = self.encode_words(list(words))
        pieces = _Runs(tokens.astype(np.int32), sizes)
        used = np.array(numbers, dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[used])])[np.cumsum([0, *counts])]
        self.runs.add(pieces.take(used), np.diff(ends))
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        if len(self.known) > self.max_cached_words:
            self._forget()
        docs = [self._chunks(t) if t else [] for t in texts.to_pylist()]
        chunks = list(chain.from_iterable(docs))
        new = set(chunks) - self.known.keys()
        if new:
            self._learn(list(new))
        used = np.fromiter(map(self.known.__getitem__, chunks), dtype=np.int64, count=len(chunks))
        ids = self.runs.take(used)
        ends = np.concatenate([[0], np.cumsum(self.runs.counts[used])])
        bounds = ends[np.cumsum([0, *map(len, docs)])]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))

    def _joined(self, ids: pa.ListArray, names: pa.Array) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), " ")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that ids stand for: token texts joined by spaces, special tokens included."""
        return self._joined(ids, self.names)

    def as_numbers(self, ids: pa.ListArray) -> pa.Array:
        """Ids as decimal numbers joined by spaces."""
        return self._joined(ids, self.numbers)


@lru_cache(maxsize=2)
def load(path: str) -> WordPieces:
    """The vocabulary file, read once per Python process."""
    return WordPieces(path)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode each text and decode it again: (id, ids array<int>, decoded).

    `vocabulary` is a file that every executor can read.  Null and empty texts
    have no ids and decode to an empty text; one row comes out per row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(vocabulary)
        for batch in slices(batches, "text"):
            ids = pieces.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, pieces.decode(ids)],
                                             ["id", "ids", "decoded"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
