"""Long passages that an earlier document already has, removed word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.staging import CACHED, slices, staged
from policyflow.llm.text_arrays import Words, covered, in_runs, minimum_positions, rolling_hashes, spread


def _halves(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of `length` words that lies in one text: its first word, and the hash
    and place of the half-length window chosen to stand for it.

    The half with the least hash is chosen, so equal windows choose equal halves,
    and neighbouring windows mostly share one.
    """
    half = (length + 1) // 2
    hashes = rolling_hashes(words.hashes(), half)
    chosen = minimum_positions(hashes, length - half + 1)
    at = np.flatnonzero(in_runs(words.first, length, len(words.starts)))
    return at, hashes[chosen[at]], chosen[at]


def _kept_text(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words, the others joined by one space."""
    kept = np.flatnonzero(~removed)
    doc = np.searchsorted(words.first, kept, side="right") - 1
    last = np.ones(len(kept), dtype=bool)
    last[:-1] = doc[1:] != doc[:-1]
    data = words.data.copy()
    data[words.ends[kept[~last]]] = 0x20
    edges = np.zeros(len(data) + 2, dtype=np.int8)
    edges[words.starts[kept]] += 1
    np.subtract.at(edges, words.ends[kept] + ~last, 1)
    mask = np.cumsum(edges[:len(data)], dtype=np.int8) > 0
    offsets = np.concatenate([[0], np.cumsum(mask)])[words.offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[mask])).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 50) -> DataFrame:
    """Remove words covered by a passage of `length` words that also starts in a document with
    a smaller id: (id, n_words, n_removed, text), one row per row.

    Words are what white space separates; the text that is left has one space
    between them.  Passages are judged on the texts as given, not on what is left.

    Levels double in length.  First, windows of half the length (a sample that
    every full window contains one of) are counted over all documents; only full
    windows around a half that several documents have are compared.

    Null and empty texts have no words.  Rows without an id are never judged and
    stay whole.  Ids should be unique: rows that share one are never compared
    with each other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    # Both joins below start from this same table, so its texts are shuffled once.
    known_texts = texts.filter("id IS NOT NULL")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHED):
            words = Words(part.column("text"))
            at, half, place = _halves(words, length)
            new = np.ones(len(at), dtype=bool)
            new[1:] = place[1:] != place[:-1]
            ids = part.column("id").take(pa.array(np.searchsorted(words.first, at[new], side="right") - 1))
            yield pa.RecordBatch.from_arrays([ids, pa.array(half[new].view(np.int64))], ["id", "half"])

    halves = staged(known_texts.mapInArrow(sample, f"id {kind}, half long"), "half-passages")
    repeated = staged(halves.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b"))
                      .filter("a < b").select("half"), "repeated-halves")
    marks = halves.join(repeated, "half").groupBy("id").agg(F.collect_set("half").alias("halves"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            at, half, _ = _halves(words, length)
            doc = np.searchsorted(words.first, at, side="right") - 1
            rows, known = spread(part.column("halves"))
            known = known.to_numpy(zero_copy_only=False).view(np.uint64)
            # A half counts only in the documents it was marked for; others lack it anyway.
            go = np.isin(half, known)
            at, doc = at[go], doc[go]
            full = rolling_hashes(words.hashes(), length)[at] if len(at) else half[:0]
            ids = part.column("id")
            order = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1][doc]
            # Among the texts of this batch the smallest id decides; it alone is compared further.
            by = np.lexsort((order, full))
            same = np.concatenate([[False], full[by][1:] == full[by][:-1]])
            head = np.maximum.accumulate(np.where(same, 0, np.arange(len(by))))
            later = np.zeros(len(by), dtype=bool)
            later[by] = order[by] > order[by][head] if len(by) else False
            # Decided windows leave as runs, under keys of their own.
            own = np.flatnonzero(later)
            start = np.ones(len(own), dtype=bool)
            start[1:] = (np.diff(at[own]) != 1) | (np.diff(doc[own]) != 0)
            first = own[start]
            count = np.diff(np.append(np.flatnonzero(start), len(own)))
            rest = np.flatnonzero(~later)
            rows = np.concatenate([first, rest])
            yield pa.RecordBatch.from_arrays([
                pa.array((full[rows] + np.concatenate([at[first], 0 * rest]).astype(np.uint64)).view(np.int64)),
                ids.take(pa.array(doc[rows])),
                pa.array((at[rows] - words.first[doc[rows]]).astype(np.int32)),
                pa.array(np.concatenate([count, 0 * rest]).astype(np.int32)),
            ], ["key", "id", "at", "decided"])

    found = known_texts.join(marks, "id").mapInArrow(windows, f"key long, id {kind}, at int, decided int")
    earlier = F.min(F.when(F.col("decided") == 0, F.col("id"))).over(Window.partitionBy("key"))
    removed = (found.withColumn("earlier", earlier).filter("decided > 0 OR id > earlier")
               .groupBy("id").agg(F.collect_list("at").alias("at"),
                                  F.collect_list(F.greatest("decided", F.lit(1))).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHED):
            words = Words(part.column("text"))
            row, at = spread(part.column("at"))
            runs = spread(part.column("runs"))[1].to_numpy(zero_copy_only=False)
            begin = words.first[row] + at.to_numpy(zero_copy_only=False)
            starts = np.zeros(len(words.starts) + 1, dtype=np.int64)
            np.add.at(starts, begin, 1)
            np.subtract.at(starts, begin + runs, 1)
            gone = covered(np.cumsum(starts[:-1]) > 0, length)
            sums = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(np.diff(words.first)),
                pa.array(sums[words.first[1:]] - sums[words.first[:-1]]), _kept_text(words, gone),
            ], ["id", "n_words", "n_removed", "text"])

    # Rows without an id are added last: below a union, the texts of both joins would be planned unlike and shuffled twice.
    result = f"id {kind}, n_words long, n_removed long, text string"
    none = F.lit(None).cast("array<int>")
    unknown = texts.filter("id IS NULL").withColumns({"at": none, "runs": none})
    return (known_texts.join(removed, "id", "left").mapInArrow(cut, result)
            .unionByName(unknown.mapInArrow(cut, result))
            .withColumnRenamed("id", id_col))
