"""Lines that are equal or nearly equal across documents, reduced to one."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow.llm.components import component_labels
from policyflow.llm.similar_sets import Shingles, distinct_in_rows, links, minimum_keys, runs_of, sketched_regions
from policyflow.llm.staging import CACHED, slices, staged
from policyflow.llm.text_arrays import mix, spread, utf8

# Bytes of a line's sketch.  Of two lines at 80 %, fewer than 55 % agree once in some million pairs.
_SKETCH = 64
_ALIKE = 0.55

# A 64-bit code for every code point.
_POINT_CODES = mix(np.arange(1, 0x110001, dtype=np.uint64))


def _points(data: np.ndarray, *places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Code points of UTF-8 bytes, and `places` in the bytes as places in the code points."""
    inner = np.flatnonzero((data & 0xC0) == 0x80)
    if not len(inner) and not (data & 0x80).any():
        return data, *places
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    return points, *(at - np.searchsorted(inner, at) for at in places)


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes as 64-bit codes, with row bounds in code points."""
    points, bounds = _points(data, bounds)
    return _POINT_CODES[points], bounds


def _run_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """32-bit hashes of the runs of `length` characters that begin at each place; a shorter line is one run.

    What stands between the last run of a line and the next line repeats the line's
    first run, so the hashes from one start to the next are the line's set.
    """
    points, factor = points.astype(np.uint32), np.uint32(0x9E3779B1)
    count = max(len(points) - length + 1, 0)
    hashes = np.zeros(len(points), dtype=np.uint32)
    for k in range(length if count else 0):
        hashes[:count] *= factor
        hashes[:count] += points[k:k + count]
    sizes = ends - starts
    short = np.flatnonzero(sizes < length)
    alone = sizes[short].astype(np.uint32)
    for k in range(length - 1):
        longer = sizes[short] > k
        alone[longer] = alone[longer] * factor + points[starts[short[longer]] + k]
    hashes[starts[short]] = alone
    after = starts + np.maximum(sizes - length + 1, 1)
    free = np.append(starts[1:], len(points)) - after
    upto = np.cumsum(free)
    hashes[np.arange(free.sum()) + np.repeat(after - (upto - free), free)] = np.repeat(hashes[starts], free)
    for shift, odd in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes ^= hashes >> np.uint32(shift)
        hashes *= np.uint32(odd)
    hashes ^= hashes >> np.uint32(16)
    return hashes


def letter_shingles(length: int) -> Shingles:
    """Distinct runs of `length` characters; a shorter text is one run."""
    def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return distinct_in_rows(*runs_of(*_letters(*utf8(texts)), length), len(texts))
    return cut


class _Lines:
    """The lines of a batch of texts: byte bounds, text number, and which hold more than white space."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = utf8(texts)
        breaks = np.flatnonzero(self.data == 0x0A)
        # Every text has a line more than it has breaks.
        self.starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        self.ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        counts = np.diff(np.searchsorted(breaks, self.offsets)) + 1
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.text = np.repeat(np.arange(len(texts)), counts)
        # What follows a line up to the next one that is not empty is line feeds, so it may count with the line.
        self.filled = self.ends > self.starts
        if self.filled.any():
            word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
            self.filled[self.filled] = np.logical_or.reduceat(word, self.starts[self.filled])

    def digests(self, chosen: np.ndarray) -> np.ndarray:
        """128-bit digests of the chosen lines, as two 64-bit numbers each."""
        data = memoryview(self.data)
        return np.frombuffer(b"".join([
            blake2b(data[start:end], digest_size=16).digest()
            for start, end in zip(self.starts[chosen].tolist(), self.ends[chosen].tolist())
        ]), dtype=np.int64).reshape(-1, 2)

    def column(self, chosen: np.ndarray) -> pa.Array:
        """The chosen lines (ascending) as texts."""
        sizes = self.ends[chosen] - self.starts[chosen]
        upto = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - (upto - sizes), sizes)
        return pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(np.concatenate([[0], upto]).astype(np.int64)),
            pa.py_buffer(self.data[at])).cast(pa.string())


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                          percent: int = 80, bands: int = 24, width: int = 4, row_col: str | None = None) -> DataFrame:
    """Keep one line of each group of similar lines: (id, n_lines, n_removed, text), one row per row.

    Two lines are similar when their sets of `length`-character shingles have a
    Jaccard similarity of `percent` or more; groups are connected through such
    pairs.  The line of the smallest id, and first in it, stays.  Lines of white
    space are never removed.

    Equal lines are counted once.  MinHash keys bring lines that may be similar
    together (a pair just at 80 % misses all 24 of them with probability 3e-6), and
    sketches tell those apart that only met by chance.  Exact overlaps decide, and a
    distributed union-find forms the groups.

    A null text stays null and has no lines, an empty text has one.  Rows without an
    id stay whole and do not count as a place.  Ids should be unique: rows that
    share one share their line places too.  With `row_col`, a column of that name holds
    the rest of the input row as a struct, so nothing needs to be joined back.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    whole = texts if row_col is None else docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*others).alias("row"))
    result = (T.StructType().add("id", texts.schema["id"].dataType).add("n_lines", "long").add("n_removed", "long")
              .add("text", "string"))
    if row_col is not None:
        result.add(row_col, whole.schema["row"].dataType)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHED):
            lines = _Lines(part.column("text"))
            chosen = np.flatnonzero(lines.filled)
            digests = lines.digests(chosen)
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(lines.text[chosen])),
                pa.array((chosen - lines.first[lines.text[chosen]]).astype(np.int32)),
                pa.array(digests[:, 0]), pa.array(digests[:, 1]),
            ], ["id", "line", "d1", "d2"])

    def sign(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lines = _Lines(column)
        chosen = np.flatnonzero(lines.filled)
        # The first of equal lines in the batch stands for all.
        nodes, new = np.unique(lines.digests(chosen)[:, 0], return_index=True)
        order = np.argsort(new)
        chosen = chosen[new[order]]
        points, starts, ends = _points(lines.data, lines.starts[chosen], lines.ends[chosen])
        return nodes[order].view(np.uint64), *minimum_keys(_run_hashes(points, starts, ends, length), starts, bands, width, sketch=_SKETCH)

    filled = texts.filter("id IS NOT NULL AND text IS NOT NULL")
    places = staged(filled.mapInArrow(cut, f"id {kind}, line int, d1 long, d2 long"), "line-places")
    nodes = staged(places.groupBy("d1", "d2").agg(F.min(F.struct("id", "line")).alias("place"), F.count("*").alias("n")),
                   "distinct-lines")
    near = sketched_regions(filled.select("text"), sign, _ALIKE, expected=bands * nodes.count())
    # Should two lines have the same first hash, one of them stands alone.
    near = staged(nodes.withColumn("node", F.col("d1")).join(near, "node").dropDuplicates(["node"]), "line-regions")

    wanted = (near.groupBy("place.id")
              .agg(F.sort_array(F.collect_list(F.struct("place.line", "node", "region"))).alias("lines"))
              .select("id", F.col("lines.line").alias("line"), F.col("lines.node").alias("node"),
                      F.col("lines.region").alias("region")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHED):
            lines = _Lines(part.column("text"))
            row, line = spread(part.column("line"))
            chosen = lines.first[row] + line.to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [part.column("region").flatten(), part.column("node").flatten(), lines.column(chosen)],
                ["region", "node", "text"])

    # Both joins of texts start from this same table, with all its columns, so it is shuffled once.
    known = whole.filter("id IS NOT NULL")
    members = known.join(wanted, "id").mapInArrow(fetch, "region long, node long, text string")
    labels = component_labels(links(members, letter_shingles(length), percent))

    grouped = near.join(labels, "node").select("component", "d1", "d2", "place")
    kept = grouped.groupBy("component").agg(F.min("place").alias("stays"))
    # Of each repeated or similar line: the one place where it stays, if any.
    stays = staged(nodes.join(grouped.join(kept, "component").select("d1", "d2", "stays"), ["d1", "d2"], "left")
                   .filter("n > 1 OR stays IS NOT NULL")
                   .select("d1", "d2", F.coalesce("stays", "place").alias("stays")), "lines-that-stay")
    removed = (places.join(stays, ["d1", "d2"])
               .filter(F.struct("id", "line") != F.col("stays"))
               .groupBy("id").agg(F.collect_set("line").alias("lines")))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHED):
            lines = _Lines(part.column("text"))
            row, line = spread(part.column("lines"))
            gone = np.zeros(len(lines.starts), dtype=bool)
            gone[lines.first[row] + line.to_numpy(zero_copy_only=False)] = True
            counts = np.diff(lines.first)
            lost = np.bincount(lines.text[gone], minlength=len(counts))
            kept = part.column("text").to_pylist()
            for i in np.flatnonzero(lost):
                stay = ~gone[lines.first[i]:lines.first[i + 1]]
                kept[i] = "\n".join(t for t, s in zip(kept[i].split("\n"), stay) if s)
            none = part.column("text").is_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.where(none, 0, counts)), pa.array(lost), pa.array(kept, pa.string()),
                 *([] if row_col is None else [part.column("row")])], result.names)

    unknown = whole.filter("id IS NULL").withColumn("lines", F.lit(None).cast("array<int>"))
    return (known.join(removed, "id", "left").mapInArrow(drop, result)
            .unionByName(unknown.mapInArrow(drop, result)).withColumnRenamed("id", id_col))
