"""Texts whose shingle sets are similar, linked exactly inside small regions.

Jaccard distance is a metric.  That is used twice: near texts are first brought
together in regions, and a region too large for one task is divided between
pivots, with texts near a border in both parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.components import component_labels
from policyflow.llm.staging import CACHED, slices, staged
from policyflow.llm.text_arrays import Words, mix, rolling_hashes, run_hashes, running_sums, utf8

# Shingles of a column of texts: hashes, distinct in each text, and row bounds.
Shingles = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def distinct_in_rows(values: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row, sorted, and the n + 1 row bounds; `rows` is ascending."""
    if n <= 1 << 16:  # short numbers are sorted without comparisons
        order = np.argsort(values)
        order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
    else:
        order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.searchsorted(rows[new], np.arange(n + 1))


def runs_of(codes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` codes, and their row numbers; a shorter row is one run."""
    sizes = np.diff(first)
    counts = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    upto = np.cumsum(counts)
    rows = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(rows)) + np.repeat(first[:-1] - (upto - counts), counts)
    sums = running_sums(codes)
    full = rolling_hashes(codes, length, sums)
    out = full[np.minimum(at, len(full) - 1)] if len(full) else np.zeros(len(at), dtype=np.uint64)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    out[upto[short] - 1] = run_hashes(sums, first[short], first[short + 1]) ^ sizes[short].astype(np.uint64)
    return out, rows


def word_shingles(length: int) -> Shingles:
    """Distinct runs of `length` words in lower case (A-Z); a shorter text is one run."""
    def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, lower=True)
        return distinct_in_rows(*runs_of(words.hashes(), words.first, length), len(texts))
    return cut


def minimum_keys(hashes: np.ndarray, starts: np.ndarray, bands: int, width: int, seed: int = 11,
                 sketch: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """MinHash band keys and sketches of rows of 32-bit hashes, which begin at `starts`.

    Two rows share one of the keys with probability 1 - (1 - J^width)^bands.
    A sketch is the last bytes of the first `sketch` minima: two rows agree in about a
    share J of them.
    """
    draw = np.random.default_rng(seed)
    flips = draw.integers(0, 2**32, bands, dtype=np.uint32)
    factors = draw.integers(0, 2**32, bands * width, dtype=np.uint32) | np.uint32(1)
    least = np.empty((bands * width, len(starts)), dtype=np.uint32)
    flipped, product = np.empty_like(hashes), np.empty_like(hashes)
    for k in range(bands * width):
        if k % width == 0:
            np.bitwise_xor(hashes, flips[k // width], out=flipped)
        np.multiply(flipped, factors[k:k + 1], out=product)
        np.minimum.reduceat(product, starts, out=least[k])
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], least.shape[1], axis=1)
    for k in range(width):
        keys = mix(keys + least[k::width])
    return np.ascontiguousarray(keys.T), np.ascontiguousarray(least[:sketch].astype(np.uint8).T)


def tied_rows(key: np.ndarray, node: np.ndarray, sketch: np.ndarray, alike: float,
              close: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) of nodes that tie together the rows of each key whose sketches agree enough.

    `key` is ascending.  In each round the first row left of every key is compared
    with the key's other rows.  Rows that agree with it almost wholly need no further
    comparison: whoever resembles them resembles it.  A key is done when its rows left
    are all tied, directly or through others, and a pair comes out only if it ties rows
    that were not.  So a group of near copies costs a few rounds and a pair per row.
    """
    out_a, out_b = [node[:0]], [node[:0]]
    group = np.arange(len(key))
    joins = group.copy()
    while len(key) > 1:
        first = np.searchsorted(key, key)
        share = (sketch == sketch[first]).mean(axis=1)
        tied = np.flatnonzero((share >= alike) & (group != group[first]))
        tied = tied[np.unique(group[tied], return_index=True)[1]]
        joins[group[tied]] = group[first[tied]]
        group = joins[group]
        a, b = node[tied], node[first[tied]]
        out_a.append(np.maximum(a, b)[a != b])
        out_b.append(np.minimum(a, b)[a != b])

        left = share < close
        left[first] = False
        key, node, sketch, group = key[left], node[left], sketch[left], group[left]
        if len(key):
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            apart = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
            left = np.repeat(apart, np.diff(np.append(starts, len(key))))
            key, node, sketch, group = key[left], node[left], sketch[left], group[left]
    return np.concatenate(out_a), np.concatenate(out_b)


def _agreeing(batches: Iterator[pa.RecordBatch], alike: float, close: float = 0.95) -> Iterator[pa.RecordBatch]:
    """Rows compared with the first of their key: `tie` is that one if they agree enough, `left` says who goes on."""
    for part in slices(batches, "sketch"):
        own, first = (utf8(part.column(c))[0].reshape(part.num_rows, -1) for c in ("sketch", "first"))
        share = (own == first).mean(axis=1)
        other = part.column("node").to_numpy() != part.column("first_node").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [*map(part.column, ("key", "node", "sketch", "first_node")), pa.array(other & (share >= alike)),
             pa.array(other & (share < close))], ["key", "node", "sketch", "first_node", "tied", "left"])


# A key without the bits that mark its node, and the most bits of a filter of keys (32 MB).
_KEY = np.int64(-65536)
_FILTER_BITS = 28

# Signatures are made of slices of this many bytes: their hashes, four times as large, are passed over a hundred times.
_SIGNED = CACHED // 2
# So many keys of a task are sorted and packed at a time (16 MB), and as many stand in a range of keys at most.
_PACKED = 1 << 21
# So many nodes a task remembers to have sent.
_REMEMBERED = 1 << 18


def marked_keys(nodes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key of each node as one number: 48 bits of the key and a 16-bit mark of the node."""
    mark = mix(keys ^ nodes[:, None]).view(np.int64) & ~_KEY
    return ((keys.view(np.int64) & _KEY) | mark).ravel()


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that stand with two marks or more; `marked` is sorted, and a key may come out twice."""
    last = np.zeros(0, dtype=np.int64)
    for batch in batches:
        marked = np.concatenate([last, batch.column(0).to_numpy()])
        key = marked & _KEY
        shared = (key[1:] == key[:-1]) & (marked[1:] != marked[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(key[1:][shared]))], ["key"])
        last = marked[-1:]


def _sorted_once(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; where most are distinct, this is faster than np.unique."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def packed_keys(parts: Iterator[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Marked keys by range of keys: (range, keys), the keys of a row as bytes; ranges are the upper `bits` bits."""
    held: list[np.ndarray] = []

    def pack() -> pa.RecordBatch:
        marked = _sorted_once(np.concatenate(held))
        held.clear()
        part = marked >> np.int64(64 - bits)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        bounds = (8 * np.append(first, len(marked))).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.array(part[first]),
            pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(marked)]),
        ], ["range", "keys"])

    for part in parts:
        if len(part):
            held.append(part)
        if sum(map(len, held)) >= _PACKED:
            yield pack()
    if held:
        yield pack()


def unpacked_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marked keys of rows from `packed_keys`, which are sorted by range, in ascending order."""
    for part in whole_regions(batches, "range", "keys"):
        yield pa.RecordBatch.from_arrays([pa.array(_sorted_once(np.frombuffer(utf8(part.column("keys"))[0].tobytes(), dtype=np.int64)))], ["marked"])


def _filter_places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each key in a filter of 2**size bits."""
    keys = keys.view(np.uint64)
    return keys >> np.uint64(64 - size), (keys >> np.uint64(16)) & np.uint64((1 << size) - 1)


def key_filter(keys: DataFrame, count: int) -> tuple[np.ndarray, int]:
    """A Bloom filter of `keys`, as 64-bit words, and its size as a power of two.

    It has about 32 bits a key but never more than 32 MB.  It lets some other keys pass.
    """
    size = min(max(count, 1 << 13).bit_length() + 5, _FILTER_BITS)
    place = F.explode(F.array(F.expr(f"shiftrightunsigned(key, {64 - size})"),
                              F.expr(f"shiftrightunsigned(key, 16) & {(1 << size) - 1}")))
    found = (keys.select(place.alias("place")).groupBy(F.expr("shiftright(place, 6)").cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow())
    words = np.zeros(1 << (size - 6), dtype=np.uint64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return words, size


def may_contain(words: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Which `keys` pass a filter made by `key_filter`; all that it was made of do."""
    passed = np.ones(keys.shape, dtype=bool)
    for place in _filter_places(keys, size):
        passed &= (words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return passed


# Of a column of texts: 64-bit nodes, their keys (a row each) and their sketches (a row each).
Signatures = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sketched_regions(texts: DataFrame, sign: Signatures, alike: float, most: int = 4_000,
                     filtered: int = 1 << 25, expected: int = 0) -> DataFrame:
    """(node, region) for nodes whose sketches agree in a share `alike` or more, directly or through others.

    `sign` makes the nodes of `texts` (text).  Those that share a key are compared.
    Signatures are kept on the executors' disks while they are read twice: first to find
    the shared keys, then to send on what stands under those, told by a filter.  Sharing a key alone ties nobody, so unlike nodes do not end up in one
    region.  With more than `filtered` shared keys the filter lets too much pass, and
    a join does the rest.  `expected` is about how many keys there are; a task sorts
    one range of them at a time, so more keys make more ranges.
    """
    bits = max(12, (2 * expected // _PACKED).bit_length())

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", _SIGNED):
            nodes, keys, sketch = sign(part.column("text"))
            upper = keys.view(np.uint16).reshape(len(nodes), -1, 4)[:, :, 1:]  # the lowest 16 bits are not used
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in (nodes, upper, sketch)],
                                             ["nodes", "keys", "sketches"])

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in range(batch.num_rows):
                nodes, upper, sketch = (utf8(column.slice(row, 1))[0] for column in batch.columns)
                if len(nodes):
                    nodes = np.frombuffer(nodes.tobytes(), dtype=np.uint64)
                    upper = np.frombuffer(upper.tobytes(), dtype=np.uint16).reshape(len(nodes), -1, 3)
                    keys = np.zeros((*upper.shape[:2], 4), dtype=np.uint16)
                    keys[:, :, 1:] = upper
                    yield nodes, keys.view(np.uint64)[:, :, 0], sketch.reshape(len(nodes), -1)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed_keys((marked_keys(nodes, keys) for nodes, keys, _ in signatures(batches)), bits)

    made = texts.mapInArrow(signed, "nodes binary, keys binary, sketches binary").persist(StorageLevel.DISK_ONLY)

    # Most keys belong to one node alone.  To tell, each travels as one number with a mark,
    # which keeps the largest shuffle small.  Two nodes have the same mark under one of
    # their keys in 65,536.  A row holds many keys, since rows cost more than their bytes.
    shared = staged(made.mapInArrow(mark, "range long, keys binary").repartition("range").sortWithinPartitions("range")
                    .mapInArrow(lambda batches: shared_keys(unpacked_keys(batches)), "key long"), "shared-keys")
    count = shared.count()
    words, size = key_filter(shared, count)
    known = texts.sparkSession.sparkContext.broadcast(words)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for nodes, keys, sketch in signatures(batches):
            # A node that stands in many slices is sent once, or its keys would seem to have many nodes.
            fresh = np.array([node not in sent for node in nodes.tolist()])
            nodes, keys, sketch = nodes[fresh], keys[fresh].view(np.int64), sketch[fresh]
            if len(sent) > _REMEMBERED:
                sent.clear()
            sent.update(nodes.tolist())
            row, column = np.nonzero(may_contain(known.value, size, keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row, column]), pa.array(nodes.view(np.int64)[row]), fixed_bytes(sketch[row])],
                ["key", "node", "sketch"])

    rows = made.mapInArrow(keyed, "key long, node long, sketch binary")
    if count > filtered:  # sketches are longer than keys, so they are not shuffled with each key
        sketches = rows.groupBy("node").agg(F.min("sketch").alias("sketch"))
        rows = rows.select("key", "node").join(shared.distinct(), "key").join(sketches, "node")
    rows = staged(rows.select("key", "node", "sketch"), "keyed-sketches")
    made.unpersist()
    return agreeing_regions(rows, alike, most)


def agreeing_regions(rows: DataFrame, alike: float, most: int = 4_000) -> DataFrame:
    """(node, region) for nodes of `rows` (key, node, sketch) that share a key and agree, directly or through others.

    Keys of up to `most` nodes are worked on in one task each.  In larger ones, all
    nodes are compared with the first by a join, until few enough are left or all are tied.
    """
    ties = []
    while True:
        large = staged(rows.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("first_node"))
                       .filter(F.col("n") > most), "large-keys")
        if large.isEmpty():
            break
        heads = (large.join(rows.withColumnsRenamed({"node": "first_node", "sketch": "first"}), ["key", "first_node"])
                 .dropDuplicates(["key"]))
        compared = staged(rows.join(heads.drop("n"), "key").select("key", "node", "sketch", "first_node", "first").mapInArrow(
            lambda batches: _agreeing(batches, alike),
            "key long, node long, sketch binary, first_node long, tied boolean, left boolean"), "compared-keys")
        ties.append(compared.filter("tied").select(F.col("node").alias("a"), F.col("first_node").alias("b")))
        unfinished = compared.filter("left AND NOT tied").select("key").distinct()
        rows = staged(rows.join(large, "key", "left_anti").unionByName(
            compared.filter("left").join(unfinished, "key", "left_semi").select("key", "node", "sketch")), "keyed-sketches")

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_regions(batches, "key", "sketch"):
            sketch = utf8(part.column("sketch"))[0].reshape(part.num_rows, -1)
            a, b = tied_rows(part.column("key").to_numpy(), part.column("node").to_numpy(), sketch, alike)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    found = rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(tie, "a long, b long")
    for more in ties:
        found = found.unionByName(more)
    return component_labels(found).withColumnRenamed("component", "region")


def fixed_bytes(rows: np.ndarray) -> pa.Array:
    """A binary column with a value for each row of bytes."""
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(rows)])


def whole_regions(batches: Iterator[pa.RecordBatch], by: str = "region", sized: str = "text") -> Iterator[pa.RecordBatch]:
    """Batches sorted by region (column `by`), cut so that no region is divided.

    Shingles and their order take some hundred times the room of the text, so batches are small.
    """
    held: list[pa.RecordBatch] = []
    for part in slices(batches, sized, 2 * CACHED):
        region = part.column(by).to_numpy(zero_copy_only=False)
        if held and held[-1].column(by)[0].as_py() != region[0]:
            yield pa.concat_batches(held)
            held = []
        cut = int(np.searchsorted(region, region[-1]))
        if cut:
            yield pa.concat_batches([*held, part.slice(0, cut)])
            held = []
        held.append(part.slice(cut))
    if held:
        yield pa.concat_batches(held)


def link_rows(region: np.ndarray, values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each row the least row it is linked with, directly or through others of its region.

    Rows are linked when 100 * common values >= percent * all values.  `region`
    is ascending.  Overlaps are counted through lists of the rows that have a
    value.  A row with too few values in common with anyone is passed over, as is
    one whose whole region is linked already.
    """
    n, sizes = len(region), np.diff(bounds)
    root = np.arange(n)
    row = np.repeat(root, sizes)
    values = values ^ mix(region.astype(np.uint64))[row]
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    times = np.diff(np.append(np.flatnonzero(new), len(new)))
    value = np.empty(len(order), dtype=np.int64)
    value[order] = np.cumsum(new) - 1
    holder, listed = row, np.ones(len(row), dtype=bool)
    for _ in range(2):  # rows passed over leave the lists, so others may follow
        shared = np.bincount(row[times[value] > 1], minlength=n)
        able = (100 * shared >= percent * sizes) & (sizes > 0)
        keep = able[row] & (times[value] > 1)
        listed[listed] = keep
        row, value = row[keep], value[keep]
        times = np.bincount(value, minlength=len(times))
    having, ends = holder[order[listed[order]]], np.cumsum(times)
    first = np.searchsorted(row, np.arange(n + 1))
    low = np.searchsorted(region, region)
    high = np.searchsorted(region, region, side="right")
    for x in np.flatnonzero(able):
        a, b = low[x], high[x]
        others = able[a:b] & (root[a:b] != root[x])
        if not others.any():
            continue
        own = value[first[x]:first[x + 1]]
        counts = times[own]
        upto = np.cumsum(counts)
        at = np.arange(upto[-1]) + np.repeat(ends[own] - counts - (upto - counts), counts)
        common = np.bincount(having[at] - a, minlength=b - a)
        linked = others & (100 * common >= percent * (sizes[a:b] + sizes[x] - common))
        if linked.any():
            part = root[a:b]
            joined = np.zeros(b - a, dtype=bool)
            joined[part[linked] - a] = joined[root[x] - a] = True
            part[joined[part - a]] = a + np.argmax(joined)
    return root


def _distances(texts: pa.Array, pivots: pa.Array, shingles: Shingles) -> np.ndarray:
    """Jaccard distance of each text to each of its row's pivots (a list column); 2 where there is none."""
    own, bounds = shingles(texts)
    known: dict[str, np.ndarray] = {}
    out = np.full((len(texts), max(len(p) for p in pivots.to_pylist())), 2.0)
    for i, row in enumerate(pivots.to_pylist()):
        mine = own[bounds[i]:bounds[i + 1]]
        for k, text in enumerate(row):
            if text not in known:
                known[text] = shingles(pa.array([text]))[0]
            common = len(np.intersect1d(mine, known[text], assume_unique=True))
            out[i, k] = 1 - common / max(len(mine) + len(known[text]) - common, 1)
    return out


def divide(members: DataFrame, shingles: Shingles, percent: int, pivots: int = 8) -> DataFrame:
    """Cells (parent, region, node, text): each region of `members` divided between texts chosen as pivots.

    A text is at home with the first pivot that is at most r away, or with the rest if
    there is none.  Linked texts are at most t apart.  So, by the triangle inequality,
    a text can have links into a pivot's cell only if it is at most r + t away from that
    pivot and more than r - t from all before; it is copied into those cells.  No link
    is lost, and a text unlike all pivots comes out once, in the rest.
    """
    apart = 1 - percent / 100 + 1e-9
    radius = 2 * apart
    chosen = staged(members.groupBy("region", (F.pmod(F.xxhash64("node", "region"), F.lit(pivots))).alias("slot"))
                    .agg(F.min_by("text", F.xxhash64("region", "node")).alias("pivot"))
                    .groupBy("region").agg(F.sort_array(F.collect_set("pivot")).alias("pivots")), "region-pivots")
    kind = members.schema["region"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "pivots"):
            far = _distances(part.column("text"), part.column("pivots"), shingles)
            far = np.column_stack([far, np.zeros(len(far))])  # the rest takes whoever no pivot holds
            before = np.column_stack([np.full(len(far), 2.0), np.minimum.accumulate(far[:, :-1], axis=1)])
            row, cell = np.nonzero((far <= radius + apart) & (before > radius - apart))
            region = part.column("region").to_numpy()[row]
            cells = mix(region.astype(np.uint64) ^ mix(cell.astype(np.uint64) + np.uint64(1)))
            yield pa.RecordBatch.from_arrays(
                [part.column("region").take(pa.array(row)), pa.array(cells.view(np.int64)),
                 part.column("node").take(pa.array(row)), part.column("text").take(pa.array(row))],
                ["parent", "region", "node", "text"])

    return members.join(chosen, "region").mapInArrow(assign, f"parent {kind}, region long, node long, text string")


def _tiles(members: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """Regions that no pivot divides, dealt into blocks; each pair of blocks becomes a region."""
    blocks = F.ceil(2 * F.col("rows") / most).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int")
    return (members.join(sizes, "region").withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"),
                    "node", "text"))


def links(members: DataFrame, shingles: Shingles, percent: int, most: int = 4_000,
          levels: int = 3) -> DataFrame:
    """Links (a, b) that connect exactly the similar nodes of each region of `members` (region, node, text).

    Regions of up to `most` texts are joined in one task each.  Larger ones are
    divided between pivots, up to `levels` times.  Where that would not halve the pairs
    to compare, because the texts are all alike and stand in many cells, the region is
    joined block by block instead, as is what stays large.
    """
    done = []
    for level in range(levels + 1):
        members = staged(members, "region-members")
        large = staged(members.groupBy("region").agg(F.count("*").alias("rows")).filter(F.col("rows") > most),
                       "large-regions")
        if large.isEmpty():
            break
        done.append(members.join(large, "region", "left_anti"))
        members = members.join(large.select("region"), "region", "left_semi")
        if level == levels:
            members = _tiles(members, large, most)
            break
        cells = staged(divide(members, shingles, percent).select("parent", "region", "node"), "region-cells")
        pairs = cells.groupBy("parent", "region").agg(F.count("*").cast("double").alias("n")).groupBy("parent").agg(
            F.sum(F.col("n") * F.col("n")).alias("pairs"))
        alike = staged(large.join(pairs, large["region"] == pairs["parent"]).filter("2 * pairs > double(rows) * rows")
                       .select("region", "rows"), "undivided-regions")
        done.append(_tiles(members, alike, most))
        members = (members.withColumnRenamed("region", "parent").join(cells, ["parent", "node"])
                   .join(alike.select(F.col("region").alias("parent")), "parent", "left_anti").select("region", "node", "text"))
    for part in done:
        members = members.unionByName(part)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_regions(batches):
            root = link_rows(part.column("region").to_numpy(), *shingles(part.column("text")), percent)
            node = part.column("node").to_numpy()
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

    return (members.repartition("region").sortWithinPartitions("region", "node")
            .mapInArrow(join, "a long, b long"))
