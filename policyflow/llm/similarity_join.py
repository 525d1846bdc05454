"""Documents linked by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.components import component_labels
from policyflow.llm.similar_sets import agreeing_regions, fixed_bytes, links, minimum_keys, word_shingles
from policyflow.llm.staging import CACHED, slices, staged
from policyflow.llm.text_arrays import mix


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                      percent: int = 80, bands: int = 24, width: int = 4) -> DataFrame:
    """(id, n_shingles, component_id), one row per row: documents connected by similarity.

    Two documents are linked when their sets of `length`-word shingles (lower
    case; a shorter text is one shingle) have a Jaccard similarity of `percent`
    or more.  A component is named by its smallest id.

    Documents with equal sets are one node.  Nodes that may be near are gathered in
    regions by MinHash keys: with 24 keys of 4 values, a pair at 85 % misses all
    of them with probability 2e-8.  In a large corpus most pairs with a common key are
    far less similar, and would chain much of it together.  So a key ties only nodes
    that agree in a share of all minima, `percent` less 30 points; a pair at 85 % falls
    short of that with probability 3e-11.  Regions are then joined exactly, large
    ones after division between pivots (see `similar_sets`).

    Null and empty texts have no shingles and are linked with nothing.  A row
    without an id may connect others but names no component unless all lack one.
    """
    shingles = word_shingles(length)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHED):
            values, bounds = shingles(part.column("text"))
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            filled = np.append(bounds[some], bounds[-1])
            digest, keys = np.zeros((2, len(sizes)), dtype=np.uint64), np.zeros((0, bands), dtype=np.uint64)
            minima = np.zeros((len(sizes), bands * width), dtype=np.uint8)
            if len(some):
                keys, minima[some] = minimum_keys((values >> np.uint64(32)).astype(np.uint32), filled[:-1], bands, width,
                                                  sketch=bands * width)
                for k in range(2):
                    digest[k, some] = np.add.reduceat(mix(values + np.uint64(k)), filled[:-1])
            counts = np.where(sizes > 0, bands, 0)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(sizes), pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                         pa.array(keys.ravel().view(np.int64))),
                fixed_bytes(minima),
            ], ["id", "n", "d1", "d2", "keys", "sketch"])

    sketches = staged(texts.mapInArrow(sketch, f"id {kind}, n long, d1 long, d2 long, keys array<long>, sketch binary"),
                      "set-sketches")
    nodes = staged(sketches.filter("n > 0").groupBy("d1", "d2").agg(F.min("id").alias("id"), F.first("keys").alias("keys"),
                                                                     F.first("sketch").alias("sketch"))
                   .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    of_key = Window.partitionBy("key")
    shared = (nodes.select("node", F.explode("keys").alias("key"))
              .withColumn("alone", F.min("node").over(of_key) == F.max("node").over(of_key)).filter("NOT alone"))
    rows = staged(shared.join(nodes.select("node", "sketch"), "node").select("key", "node", "sketch"), "keyed-sketches")
    near = staged(agreeing_regions(rows, percent / 100 - 0.3), "similarity-regions")
    members = texts.join(nodes.join(near, "node").select("id", "node", "region"), "id").select("region", "node", "text")
    labels = component_labels(links(members, shingles, percent))

    named = nodes.select("d1", "d2", "node", "id").join(labels, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = staged(named.join(least, "component").select("d1", "d2", "component_id"), "set-components")
    empty = sketches.filter("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return (sketches.filter("n > 0").join(found, ["d1", "d2"]).select("id", "n", "component_id")
            .unionByName(empty)
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id"))
