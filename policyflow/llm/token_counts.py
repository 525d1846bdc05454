"""Token counts of whole texts, by merging the symbols of many words at once.

The words of a batch lie one after another in one array of symbols.  In each
round every word applies its lowest-ranked pair, wherever the word has it, and
words without a known pair are done.  What counts is how many symbols are left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from policyflow.llm.staging import slices
from policyflow.llm.text_arrays import Words

_NONE = np.int64(2**62)
# Characters whose words are cut into pre-tokens in one call.
_CHUNK = 1 << 20


class MergeRules:
    """Pairs of a vocabulary with word ends (a `tokenizers` JSON file), with their ranks.

    How text is normalised and cut into pre-tokens is left to the file's own
    rules, so letters count as letters in exactly the library's sense.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.cut = Tokenizer.from_file(path)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        letters = [c for c in vocab if len(c) == 1]
        self.inner = np.zeros(1 + max(map(ord, letters)), dtype=np.int64)
        self.last = self.inner.copy()
        for c in letters:
            self.inner[ord(c)], self.last[ord(c)] = vocab[c], vocab[c + end]
        self.size = 1 + max(vocab.values())
        merges = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.keys, self.ranks = np.unique(keys, return_index=True)  # of equal pairs the first counts
        self.made = made

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; a very large number where no rule joins them."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], _NONE)

    def count_symbols(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many symbols each sequence has left when no pair can be merged any more.

        `symbols` holds the sequences one after another, `sizes` (all at least 1)
        their lengths.
        """
        counts = sizes.copy()
        live = np.flatnonzero(sizes > 1)
        symbols = symbols[np.repeat(sizes > 1, sizes)]
        while len(live):
            size = counts[live]
            ends = np.cumsum(size)
            starts = ends - size
            rank = np.full(len(symbols), _NONE)
            rank[:-1] = self.pair_ranks(symbols[:-1], symbols[1:])
            rank[ends - 1] = _NONE  # no pair reaches into the next sequence
            least = np.minimum.reduceat(rank, starts)
            hit = (rank == np.repeat(least, size)) & (rank < _NONE)
            # Of pairs that overlap (as in "aaa") every second one is taken, from the left.
            at = np.flatnonzero(hit)
            new_run = np.ones(len(at), dtype=bool)
            new_run[1:] = np.diff(at) > 1
            first = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            counts[live] = np.add.reduceat(stays.astype(np.int64), starts)
            going = (least < _NONE) & (counts[live] > 1)
            symbols = symbols[stays & np.repeat(going, size)]
            live = live[going]
        return counts

    def _plain_counts(self, words: list[str]) -> np.ndarray:
        """Tokens of words without special strings; no word holds ASCII white space."""
        normal = self.cut.normalizer.normalize_str
        words = [w.lower() if w.isascii() else normal(w) for w in words]
        text = "\n".join(words)  # normalised words have no line breaks
        tokens = self.cut.pre_tokenizer.pre_tokenize_str(text)
        if not tokens:
            return np.zeros(len(words), dtype=np.int64)
        bounds = np.cumsum([len(w) + 1 for w in words])
        owner = np.searchsorted(bounds, [span[0] for _, span in tokens], side="right")
        sizes = np.array([len(t) for t, _ in tokens], dtype=np.int64)
        points = np.frombuffer("".join(t for t, _ in tokens).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.inner[points]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[points[ends]]
        return np.bincount(owner, self.count_symbols(symbols, sizes), len(words)).astype(np.int64)

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; a special string inside a word is one token."""
        parts, owner = [], []
        counts = np.zeros(len(words), dtype=np.int64)
        for i, word in enumerate(words):
            if "<|" in word:
                pieces = self.special.split(word)
                counts[i] = len(pieces) - 1
                parts += pieces
                owner += [i] * len(pieces)
            else:
                parts.append(word)
                owner.append(i)
        begin = size = 0
        for end, part in enumerate(parts, 1):
            size += len(part) + 1
            if size >= _CHUNK or end == len(parts):
                np.add.at(counts, owner[begin:end], self._plain_counts(parts[begin:end]))
                begin, size = end, 0
        return counts


class WordCounter:
    """Counts the tokens of texts and remembers the words it has seen, up to a number of them."""

    def __init__(self, rules: MergeRules, max_known: int = 2_000_000):
        self.rules, self.max_known = rules, max_known
        self.known, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and tokens of each text; a null text has none."""
        words = Words(texts)
        name, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, name)
        seen = at < len(self.known)
        seen[seen] = self.known[at[seen]] == name[seen]
        tokens = np.zeros(len(name), dtype=np.int64)
        tokens[seen] = self.counts[at[seen]]
        new = np.flatnonzero(~seen)
        data = words.data.tobytes()
        tokens[new] = self.rules.count_words(
            [data[a:b].decode("utf-8", "replace")
             for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())])
        if len(self.known) + len(new) > self.max_known:
            self.known, self.counts = name, tokens
        elif len(new):
            self.known = np.insert(self.known, at[new], name[new])
            self.counts = np.insert(self.counts, at[new], tokens[new])
        upto = np.concatenate([[0], np.cumsum(tokens[which])])
        return np.diff(words.offsets), np.diff(upto[words.first])


@lru_cache(maxsize=2)
def load(path: str) -> MergeRules:
    """The vocabulary file, read once per Python process."""
    return MergeRules(path)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for each row of `docs`: its size in UTF-8 and in tokens.

    `vocabulary` is a file that every executor can read.  Special strings inside a
    text count as one token; none are added.  Null and empty texts have no bytes
    and no tokens; one row comes out per row, repeated ids included.  Texts are
    taken in slices, so a task's memory depends on its longest text alone.  Words
    are remembered by a 64-bit hash within a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(load(vocabulary))
        for part in slices(batches, "text"):
            sizes, tokens = counter.count(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes), pa.array(tokens)],
                                             ["id", "n_bytes", "n_tokens"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
