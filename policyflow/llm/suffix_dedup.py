"""Repeated byte strings, found with suffix arrays per shard and removed but for their first place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.staging import CACHED, slices, staged
from policyflow.llm.text_arrays import (
    byte_codes, covered, in_runs, minimum_positions, rolling_hashes, spread, utf8,
)


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them (zeros past the end)."""
    out = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    for span in (1, 2, 4):
        out = (out[:len(out) - span] << np.uint64(8 * span)) | out[span:]
    return out[:len(data)]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions sorted by the bytes from there to the end.

    Larsson-Sadakane refinement: positions are first sorted by eight bytes.  Then
    only groups that are still equal are sorted again, by the ranks of what
    follows, which doubles the compared length each time.
    """
    n = len(data)
    key = _words_at(data)
    order = np.argsort(key)
    starts = np.ones(n + 1, dtype=bool)
    starts[1:n] = key[order[1:]] != key[order[:-1]]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts[:n], np.arange(n), 0))
    length, still = 8, np.arange(n)
    while True:
        still = still[~(starts[still] & starts[still + 1])]
        if not len(still):
            return order
        members = order[still]
        follow = members + length
        # Nothing follows the last suffixes: of equal ones, the shorter comes first.
        after = np.where(follow < n, rank[np.minimum(follow, n - 1)] + 1, np.maximum(n - follow, -8))
        own = rank[members]
        by = np.argsort(own * (n + 9) + after + 8)
        own, after, members = own[by], after[by], members[by]
        order[still] = members
        starts[still[1:]] |= (own[1:] == own[:-1]) & (after[1:] != after[:-1])
        rank[members] = np.maximum.accumulate(np.where(starts[still], still, 0))
        length *= 2


_BYTE_LIMITS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int, lane: int = 64) -> np.ndarray:
    """How many bytes, up to `limit`, each position in `order` shares with the one before it.

    Kasai's bound: a position shares at least one byte less than its left
    neighbour in the text did.  Every `lane`-th position is followed at once.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    words = np.concatenate([_words_at(data), np.zeros(limit + 8, dtype=np.uint64)])
    shared = np.zeros(n, dtype=np.int64)
    have = np.zeros(-(-n // lane), dtype=np.int64)
    for step in range(lane):
        at = np.arange(step, n, lane)
        have = np.maximum(have[:len(at)] - 1, 0)
        other = before[at]
        have[other < 0] = 0
        live = np.flatnonzero((other >= 0) & (have < limit))
        while len(live):
            differ = words[at[live] + have[live]] ^ words[other[live] + have[live]]
            equal = differ == 0
            have[live[~equal]] += 7 - np.searchsorted(_BYTE_LIMITS, differ[~equal], side="right")
            have[live[equal]] += 8
            live = live[equal]
            live = live[have[live] < limit]
        room = n - np.maximum(at, other)
        have = np.minimum(have, np.minimum(limit, room))
        shared[at] = have
    return shared[order]


def _later_in_shard(data: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """For each window start in `begins` (ascending) whether the same bytes begin earlier there too."""
    if not len(begins):
        return np.zeros(0, dtype=bool)
    marks = np.zeros(len(data), dtype=bool)
    marks[begins] = True
    part = np.flatnonzero(covered(marks, length))
    text, wanted = data[part], marks[part]
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order, length) < length)
    chosen = wanted[order]
    order, group = order[chosen], group[chosen]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(order))))
    later = np.zeros(len(text), dtype=bool)
    later[order] = order > earliest
    return later[wanted]


class _Anchors:
    """Windows of `length` bytes of a batch of texts, each with the short string that stands for it.

    The string is the one of least hash inside the window, so equal windows
    choose alike and neighbours mostly share it.
    """

    def __init__(self, column: pa.Array, length: int):
        self.data, self.offsets = utf8(column)
        short = max(length // 3, 1)
        hashes = rolling_hashes(byte_codes(self.data), short)
        chosen = minimum_positions(hashes, length - short + 1)
        self.at = np.flatnonzero(in_runs(self.offsets, length, len(self.data)))
        self.place = chosen[self.at]
        self.hash = hashes[self.place]

    def texts(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, at, side="right") - 1


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new run begins: the first column counts up by one in a run, the others stay equal."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.diff(columns[0]) != 1
    for c in columns[1:]:
        new[1:] |= c[1:] != c[:-1]
    return new


def _ragged(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings cut from `data`."""
    ends = np.cumsum(sizes)
    index = np.arange(sizes.sum()) + np.repeat(begins - (ends - sizes), sizes)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes),
        [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data[index])]).cast(pa.binary())


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 100, most: int = 10_000) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts earlier:
    (id, n_bytes, n_removed, n_spans, kept), one row per row.

    Earlier means in a document with a smaller id, or further left in the same
    one.  Texts count as UTF-8; `kept` is binary, since a cut may fall inside a
    letter.  Strings never cross documents and are judged on the texts as given.

    Short strings that stand for the windows around them are counted over all
    documents, and only windows whose string occurs twice go on.  Each shard (a
    few megabytes of text) sorts these in a suffix array, drops those that have
    an earlier place in the shard, and sends the rest, as pieces of text, to
    where windows with the same short string meet.  There, sorted windows are
    merged by binary search.  A passage that very many documents share leaves
    one piece per shard.  Around a short string that occurs more than `most`
    times, each window travels alone under its own hash, so only equal windows
    meet and no task holds all surroundings of a common phrase.

    Null and empty texts have no bytes.  Rows without an id stay whole.  Ids should
    be unique: of rows that share one, either may count as the earlier.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    # Both joins below start from this same table, so its texts are shuffled once.
    known_texts = texts.filter("id IS NOT NULL")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHED):
            found = _Anchors(part.column("text"), length)
            new = np.ones(len(found.at), dtype=bool)
            new[1:] = found.place[1:] != found.place[:-1]
            cells = np.stack([found.texts(found.at[new]).astype(np.uint64), found.hash[new]], axis=1)
            cells, times = np.unique(cells.view("u8,u8").ravel(), return_counts=True)
            # One row per document and string, or two if the document repeats it.
            cells = np.repeat(cells, np.minimum(times, 2))
            ids = part.column("id").take(pa.array(cells["f0"].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(cells["f1"].view(np.int64))], ["id", "anchor"])

    anchors = staged(known_texts.mapInArrow(sample, f"id {kind}, anchor long"),
                     "text-anchors")
    repeated = staged(anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
                      .select("anchor", F.when(F.col("n") > most, F.col("anchor")).alias("common")),
                      "repeated-anchors")
    marks = anchors.join(repeated, "anchor").groupBy("id").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set("common").alias("common"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            part = part.sort_by("id")
            found = _Anchors(part.column("text"), length)
            known, common = (np.unique(spread(part.column(c))[1].to_numpy(zero_copy_only=False).view(np.uint64))
                             for c in ("anchors", "common"))
            go = np.isin(found.hash, known)
            at, place, anchor = found.at[go], found.place[go], found.hash[go]
            later = _later_in_shard(found.data, at, length)
            alone = np.isin(anchor, common) & ~later
            new = _run_starts(at, later, np.where(later, -1, place)) | alone
            first = np.flatnonzero(new)
            counts = np.diff(np.append(first, len(at)))
            done = later[first]
            begins = at[first]
            doc = found.texts(begins)
            pieces = _ragged(found.data, begins, np.where(done | alone[first], 0, counts + length - 1))
            # Decided runs travel under keys of their own.
            key = np.where(done, anchor[first] + begins.astype(np.uint64), anchor[first])
            if alone.any():
                key[alone[first]] = rolling_hashes(byte_codes(found.data), length)[at[alone]]
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64)), part.column("id").take(pa.array(doc)),
                pa.array((begins - found.offsets[doc]).astype(np.int32)), pa.array(counts.astype(np.int32)),
                pa.array(done), pieces,
            ], ["key", "id", "at", "runs", "done", "piece"])

    pieces = known_texts.join(marks, "id").mapInArrow(
        shards, f"key long, id {kind}, at int, runs int, done boolean, piece binary")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by key, then id and place, so the first window seen is the earliest."""
        last_key, seen = None, np.zeros(0, dtype=np.uint64)
        for part in slices(batches, "piece"):
            keys = part.column("key").to_numpy()
            data, offsets = utf8(part.column("piece"))
            decided = part.column("done").to_numpy(zero_copy_only=False)
            # A window that travels alone is a later one if the row before has its key.
            again = np.concatenate([[keys[0] == last_key], keys[1:] == keys[:-1]])
            alone = np.flatnonzero(again & ~decided & (np.diff(offsets) == 0))
            at = np.flatnonzero(in_runs(offsets, length, len(data)))
            full = rolling_hashes(byte_codes(data), length)[at] if len(at) else np.zeros(0, dtype=np.uint64)
            row = np.searchsorted(offsets, at, side="right") - 1
            first = np.zeros(len(at), dtype=bool)
            first[np.unique(full, return_index=True)[1]] = True
            go_on = keys[row] == last_key if last_key is not None else np.zeros(len(at), dtype=bool)
            if go_on.any() and len(seen):
                found = np.minimum(np.searchsorted(seen, full[go_on]), len(seen) - 1)
                first[go_on] &= seen[found] != full[go_on]
            tail = keys[row] == keys[-1]
            fresh = np.unique(full[tail & first])
            seen = np.union1d(seen, fresh) if last_key == keys[-1] else fresh
            last_key = keys[-1]

            gone, where = at[~first], row[~first]
            new = np.flatnonzero(_run_starts(gone, where))
            where, begins = where[new], gone[new]
            counts = np.diff(np.append(new, len(gone)))
            done = np.concatenate([np.flatnonzero(decided), alone])
            rows = np.concatenate([where, done])
            starts = part.column("at").to_numpy()[rows] + np.concatenate([begins - offsets[where], 0 * done])
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(rows)), pa.array(starts.astype(np.int32)),
                pa.array(np.concatenate([counts, part.column("runs").to_numpy()[done]]).astype(np.int32)),
            ], ["id", "at", "runs"])

    removed = (pieces.repartition("key").sortWithinPartitions("key", "id", "at")
               .mapInArrow(merge, f"id {kind}, at int, runs int")
               .groupBy("id").agg(F.collect_list("at").alias("at"), F.collect_list("runs").alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHED):
            data, offsets = utf8(part.column("text"))
            row, at = spread(part.column("at"))
            runs = spread(part.column("runs"))[1].to_numpy(zero_copy_only=False)
            begin = offsets[row] + at.to_numpy(zero_copy_only=False)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edges, begin, 1)
            np.subtract.at(edges, begin + runs + length - 1, 1)
            gone = np.cumsum(edges[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            begins[inner] = gone[inner]
            count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
            kept = np.diff(offsets) - count(gone)
            ends = np.cumsum(kept)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(np.diff(offsets)), pa.array(count(gone)), pa.array(count(begins)),
                _ragged(data[~gone], ends - kept, kept),
            ], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Rows without an id are added last: below a union, the texts of both joins would be planned unlike and shuffled twice.
    result = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    none = F.lit(None).cast("array<int>")
    unknown = texts.filter("id IS NULL").withColumns({"at": none, "runs": none})
    return (known_texts.join(removed, "id", "left").mapInArrow(cut, result)
            .unionByName(unknown.mapInArrow(cut, result))
            .withColumnRenamed("id", id_col))
