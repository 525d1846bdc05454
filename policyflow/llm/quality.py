"""Text quality scores from a factorisation machine over hashed words and text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.staging import CACHED, slices, staged, unused_name
from policyflow.llm.text_arrays import Words

BUCKETS = 1 << 14          # hashed words
# Statistics of a text's shape, each scaled to about 0..1 and used as a feature.
STATISTICS = (
    "constant", "log_words", "word_length", "distinct_words", "most_common_word",
    "capitals", "digits", "punctuation", "other_symbols", "words_per_line", "sentence_ends",
)
SIZE = BUCKETS + len(STATISTICS) + 1   # the last one: the length given as metadata


def _byte_class(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[[ord(c) for c in chars]] = 1
    return table


_CAPITALS = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _byte_class("0123456789")
_PUNCTUATION = _byte_class(".,;:!?'\"()-")
_SYMBOLS = _byte_class("#$%&*+/<=>@[\\]^_`{|}~")
_SENTENCE_ENDS = _byte_class(".!?")
_LINE_ENDS = _byte_class("\n")


def features(texts: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of each text: (row bounds, feature numbers, values).

    Words count by their share of the text, scaled by its square root, so long
    and short texts weigh alike.  An empty or null text has only its constant.
    """
    words = Words(texts, lower=True)
    n = len(texts)
    counts = np.diff(words.first)
    doc = np.repeat(np.arange(n), counts)
    cells, times = np.unique(doc * BUCKETS + (words.hashes() % np.uint64(BUCKETS)).astype(np.int64),
                             return_counts=True)
    row, bucket = cells // BUCKETS, cells % BUCKETS
    share = times / np.maximum(counts, 1)[row]
    distinct = np.bincount(row, minlength=n)
    most = np.zeros(n)
    np.maximum.at(most, row, share)

    raw, offsets = Words(texts).data if len(texts) else words.data, words.offsets
    size = np.maximum(np.diff(offsets), 1)
    def per_text(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[raw])])
        return sums[offsets[1:]] - sums[offsets[:-1]]
    some = np.maximum(counts, 1)
    shape = np.stack([
        np.ones(n), np.log1p(counts) / 10, size / some / 20, distinct / some, most,
        per_text(_CAPITALS) / size, per_text(_DIGITS) / size, per_text(_PUNCTUATION) / some,
        per_text(_SYMBOLS) / some, some / (1 + per_text(_LINE_ENDS)) / 100,
        per_text(_SENTENCE_ENDS) / some, np.log1p(lengths) / 12,
    ], axis=1)
    shape[counts == 0, 1:-1] = 0
    shape = np.minimum(shape, 2.0)

    fixed = shape.shape[1]
    bounds = np.concatenate([[0], np.cumsum(distinct + fixed)])
    index = np.empty(bounds[-1], dtype=np.int64)
    value = np.empty(bounds[-1], dtype=np.float64)
    own = (bounds[:-1, None] + np.arange(fixed)).ravel()
    index[own], value[own] = np.tile(BUCKETS + np.arange(fixed), n), shape.ravel()
    rest = np.ones(bounds[-1], dtype=bool)
    rest[own] = False
    index[rest], value[rest] = bucket, np.sqrt(share)
    return bounds, index, value


@dataclass
class FactorisationMachine:
    """Weights of single features and low-rank factors for their pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, bounds: np.ndarray, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        """w0 + sum w x + 1/2 sum over factors of ((sum v x)^2 - sum (v x)^2), linear in the features."""
        vx = self.factors[index] * value[:, None]
        sums, squares = (np.add.reduceat(a, bounds[:-1]) for a in (vx, vx * vx))
        return self.bias + np.add.reduceat(self.weights[index] * value, bounds[:-1]) \
            + 0.5 * (sums * sums - squares).sum(axis=1)

    def scores(self, bounds: np.ndarray, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(bounds, index, value), -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, epochs: int = 8,
        batch: int = 64, rate: float = 0.05, penalty: float = 1e-4, seed: int = 5) -> FactorisationMachine:
    """Logistic loss by AdaGrad over shuffled small batches of sparse rows (index, value)."""
    draw = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(SIZE), draw.normal(0, 0.01, (SIZE, rank)))
    seen_w, seen_v, seen_b = np.full(SIZE, 1e-6), np.full((SIZE, rank), 1e-6), 1e-6
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            index = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            sizes = np.array([len(rows[i][0]) for i in chosen])
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            error = np.repeat(model.scores(bounds, index, value) - labels[chosen], sizes) / len(chosen)
            vx = model.factors[index] * value[:, None]
            sums = np.repeat(np.add.reduceat(vx, bounds[:-1]), sizes, axis=0)
            grad_v = error[:, None] * value[:, None] * (sums - vx)
            used, slot = np.unique(index, return_inverse=True)
            gw = np.bincount(slot, error * value) + penalty * model.weights[used]
            gv = np.stack([np.bincount(slot, grad_v[:, k]) for k in range(rank)], axis=1) \
                + penalty * model.factors[used]
            gb = error[bounds[:-1]].sum()
            seen_w[used] += gw * gw
            seen_v[used] += gv * gv
            seen_b += gb * gb
            model.weights[used] -= rate * gw / np.sqrt(seen_w[used])
            model.factors[used] -= rate * gv / np.sqrt(seen_v[used])
            model.bias -= rate * gb / np.sqrt(seen_b)
    return model


def _length(docs: DataFrame, length_col: str):
    return F.coalesce(F.col(length_col).cast("long"), F.lit(0)) if length_col in docs.columns else F.lit(0)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", length_col: str = "n_chars",
          max_rows: int = 4_000) -> FactorisationMachine | None:
    """Fit on at most `max_rows` labelled texts, those whose ids hash lowest.

    Only these rows' sparse features reach the driver, so its memory is bounded.
    Rows without a label or an id are ignored.  None if nothing is labelled.
    """
    chosen = staged(labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                    .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
                    .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows), "training-labels")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        _length(docs, length_col).alias("length")).join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHED):
            bounds, index, value = features(part.column("text"), part.column("length").to_numpy())
            at = pa.array(bounds.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").cast(pa.string()), part.column("label"),
                 pa.ListArray.from_arrays(at, pa.array(index.astype(np.int32))),
                 pa.ListArray.from_arrays(at, pa.array(value.astype(np.float32)))],
                ["id", "label", "index", "value"])

    table = texts.mapInArrow(run, "id string, label double, index array<int>, value array<float>").toArrow()
    if not table.num_rows:
        return None
    table = table.sort_by([("id", "ascending"), ("label", "ascending")]).combine_chunks()
    index, value = (table.column(c).combine_chunks() for c in ("index", "value"))
    rows = [(index[i].values.to_numpy().astype(np.int64), value[i].values.to_numpy().astype(np.float64))
            for i in range(table.num_rows)]
    return fit(rows, table.column("label").to_numpy())


def score(docs: DataFrame, model: FactorisationMachine | None, text_col: str = "text",
          length_col: str = "n_chars", score_col: str = "score") -> DataFrame:
    """`docs` with each text's score from 0 to 1 in `score_col`, replacing a column of that name.

    Every row is scored, empty and null texts too.  Without a model all score 0.5.
    """
    docs = docs.drop(score_col)
    if model is None:
        return docs.withColumn(score_col, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    schema = docs.schema.add(score_col, "double")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col, CACHED):
            lengths = part.column(part.num_columns - 1).to_numpy()
            given = shared.value.scores(*features(part.column(text_col), lengths))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(given)],
                                             names)

    return docs.withColumn(unused_name(docs, "length"), _length(docs, length_col)).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id"):
    """Rows kept from training: a third of the ids, by CRC-32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1
