"""Conversations that begin alike, as a trie, with totals for each of its subtrees.

A node stands for a sequence of first turns.  The totals come from an Euler tour:
every node is entered and left once, and both moves (arcs) point to the next move
of the tour.  Ranking that list gives the sums from each arc to the end of the
tour, and the difference between a node's two arcs is its subtree's total.  No
step goes through the tree level by level or holds a subtree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.staging import staged

_WORD = r"[^\x20\x09-\x0D]+"
_SUMS = ("arcs", "leaves", "saved")
_ARC, _NEXT = ("conv", "depth", "side"), ("next_conv", "next_depth", "next_side")


@dataclass(frozen=True)
class Trie:
    """`nodes` has one row per distinct sequence of first turns, `ends` says which conversations end there.

    nodes: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children,
    n_nodes, n_leaves and saved_tokens of the subtree, and the key (depth, k1, k2).
    ends: that key, part, conv_ids: ascending ids in parts of limited size.
    """

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, k1, k2, parent keys, words, last): the key of each conversation's first `depth` turns."""
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    rows = turns.select(
        F.col("conv_id").alias("conv"), "turn", F.xxhash64(F.lit(1), *content).alias("a"),
        F.xxhash64(F.lit(2), *content).alias("b"),
        F.regexp_count(content[1], F.lit(_WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "a", "b")
    rows = (rows.withColumn("depth", F.row_number().over(order).cast("long"))
            .withColumn("a", F.xxhash64("depth", "a")).withColumn("b", F.xxhash64("depth", "b")))
    sofar = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("k1", F.bit_xor("a").over(sofar)).withColumn("k2", F.bit_xor("b").over(sofar))
            .select("conv", "depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("a")).alias("up1"),
                    F.col("k2").bitwiseXOR(F.col("b")).alias("up2"), "words",
                    F.lead("depth").over(Window.partitionBy("conv").orderBy("depth")).isNull().alias("last")))


def _next_siblings(nodes: DataFrame, block: int) -> DataFrame:
    """`nodes` with the next larger `conv` that has the same parent, in two steps.

    Siblings are ordered inside blocks of ids, then the blocks are ordered, so a
    parent with very many children needs no task that sees all of them.
    """
    family = ("parent", "depth")
    nodes = nodes.withColumn("block", F.floor(F.col("conv") / block))
    blocks = nodes.groupBy(*family, "block").agg(F.min("conv").alias("least"))
    after = blocks.select(*family, "block", F.lead("least").over(
        Window.partitionBy(*family).orderBy("block")).alias("beyond")).filter("beyond IS NOT NULL")
    inside = F.lead("conv").over(Window.partitionBy(*family, "block").orderBy("conv"))
    return (nodes.withColumn("inside", inside).join(after, [*family, "block"], "left")
            .withColumn("sibling", F.coalesce("inside", "beyond")).drop("inside", "beyond", "block"))


def _arcs(nodes: DataFrame) -> DataFrame:
    """Two arcs per node: into its first child or out again, then on to its sibling or out of its parent."""
    leaf = F.col("first_child").isNull()
    long = lambda v: F.lit(v).cast("long")
    enter = F.struct(
        long(0).alias("side"), F.coalesce("first_child", "conv").alias("next_conv"),
        F.when(leaf, F.col("depth")).otherwise(F.col("depth") + 1).alias("next_depth"),
        F.when(leaf, long(1)).otherwise(long(0)).alias("next_side"), long(1).alias("arcs"),
        leaf.cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    last = F.col("sibling").isNull()
    leave = F.struct(
        long(1).alias("side"), F.coalesce("sibling", "parent").alias("next_conv"),
        F.when(last, F.col("depth") - 1).otherwise(F.col("depth")).alias("next_depth"),
        F.when(last, long(1)).otherwise(long(0)).alias("next_side"), long(1).alias("arcs"),
        long(0).alias("leaves"), long(0).alias("saved"))
    return nodes.select("conv", "depth", F.explode(F.array(enter, leave)).alias("arc")).select("conv", "depth", "arc.*")


def _rank_block(table: pa.Table, block: int) -> pa.Table:
    """Sums from each arc of a block to where the tour leaves the block, and the arc it goes on with."""
    column = lambda c: table.column(c).to_numpy()
    conv, depth, side = map(column, _ARC)
    on = table.column("next_conv").is_valid().to_numpy()
    ahead = [table.column(c).fill_null(0).to_numpy() for c in _NEXT]
    low_conv, low_depth = conv[0] // block * block, depth[0] // block * block
    code = ((conv - low_conv) * block + depth - low_depth) * 2 + side
    on &= (ahead[0] // block * block == low_conv) & (ahead[1] // block * block == low_depth)
    order = np.argsort(code)
    goal = ((ahead[0] - low_conv) * block + ahead[1] - low_depth) * 2 + ahead[2]
    at = np.arange(len(code))
    at[on] = order[np.searchsorted(code, goal[on], sorter=order)]
    head = np.ones(len(code), dtype=bool)
    head[at[on]] = False
    own = np.stack([column(c) for c in _SUMS])
    sums = own * on  # the last arc inside the block is added at the end
    while not np.array_equal(at, at[at]):
        sums, at = sums + sums[:, at], at[at]
    sums = sums + own[:, at]
    out = {c: table.column(c) for c in _ARC}
    out |= {c: table.column(c).take(pa.array(at)) for c in _NEXT}
    return pa.table(out | dict(zip(_SUMS, sums)) | {"head": head})


def rank_tour(arcs: DataFrame, block: int) -> DataFrame:
    """Sums of `arcs`, `leaves` and `saved` from each arc to the end of the tour, itself included.

    Blocks of `block` neighbouring conversations and turns are ranked inside one task each.  What is
    left, the arcs at which the tour enters a block, is ranked by pointer jumping:
    every round joins each arc with the one it points to and doubles its reach.
    """
    kinds = ", ".join(f"{c} long" for c in (*_ARC, *_NEXT, *_SUMS)) + ", head boolean"
    local = staged(arcs.groupBy(F.floor(F.col("conv") / block), F.floor(F.col("depth") / block))
                   .applyInArrow(lambda table: _rank_block(table, block), kinds), "tour-blocks")
    heads = local.filter("head").drop("head")
    while True:
        heads = staged(heads, "tour-heads")
        if heads.filter("next_conv IS NOT NULL").isEmpty():
            break
        heads = _jump(heads, heads)
    return _jump(local.drop("head"), heads).select(*_ARC, *_SUMS)


def _jump(arcs: DataFrame, known: DataFrame) -> DataFrame:
    """Let each arc point to where its next arc points, with that arc's sums added."""
    goal = known.select(*[F.col(c).alias(f"{n}") for c, n in zip(_ARC, _NEXT)],
                        *[F.col(c).alias(f"then_{c}") for c in (*_NEXT, *_SUMS)])
    return arcs.join(goal, list(_NEXT), "left").select(
        *_ARC, *[F.col(f"then_{c}").alias(c) for c in _NEXT],
        *[(F.col(c) + F.coalesce(F.col(f"then_{c}"), F.lit(0))).alias(c) for c in _SUMS])


def build_trie(turns: DataFrame, members: DataFrame | None = None, block: int = 1024) -> Trie:
    """The trie of the conversations in `turns` (conv_id, turn, role, text).

    Turns are ordered by `turn`, null first; equal numbers get a fixed but arbitrary
    order.  A null role or text is read as empty.  `members` (conv_id) adds
    conversations without turns; they end at the root, which has depth 0, no text
    and every conversation as a member.  Rows without a conv_id are left out.
    Without any conversation there are no nodes.  Turns are compared by a 128-bit hash.
    Work inside one task covers at most `block` conversation ids and as many turns of each.

    `saved_tokens` adds up, over a subtree, the words of each node's last text times
    the members beyond the first: what a shared prefix need not be computed for.
    """
    prefixes = staged(_prefixes(turns.filter("conv_id IS NOT NULL")), "turn-prefixes")
    known = prefixes.filter("depth = 1").select("conv")
    if members is not None:
        known = known.unionByName(members.select(F.col("conv_id").cast(prefixes.schema["conv"].dataType).alias("conv"))
                                  .filter("conv IS NOT NULL")).distinct()
    zero = F.lit(0).cast("long")
    root = known.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        zero.alias("depth"), zero.alias("k1"), zero.alias("k2"), "conv", "n_convs", zero.alias("words"),
        zero.alias("up1"), zero.alias("up2"))
    found = staged(prefixes.groupBy("depth", "k1", "k2").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("up1").alias("up1"), F.max("up2").alias("up2")).unionByName(root), "trie-nodes")

    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"),
                           F.col("conv").alias("parent"))
    nodes = found.join(parents, ["depth", "up1", "up2"], "left").drop("up1", "up2")
    nodes = staged(_next_siblings(nodes, block), "trie-siblings")
    children = (nodes.filter("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth"))
                .agg(F.min("conv").alias("first_child"), F.count("*").alias("n_children")))
    nodes = staged(nodes.join(children, ["conv", "depth"], "left"), "trie-family")

    # What lies between entering a node and leaving it.
    way = F.when(F.col("side") == 0, 1).otherwise(-1)
    subtrees = rank_tour(_arcs(nodes), block).groupBy("conv", "depth").agg(*[F.sum(F.col(c) * way).alias(c) for c in _SUMS])
    nodes = nodes.join(subtrees, ["conv", "depth"]).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), ((F.col("arcs") + 1) / 2).cast("long").alias("n_nodes"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "k1", "k2")

    ended = prefixes.filter("last").select("conv", "depth", "k1", "k2")
    if members is not None:
        turnless = known.join(prefixes.filter("depth = 1").select("conv"), "conv", "left_anti")
        ended = ended.unionByName(turnless.select("conv", *[zero.alias(c) for c in ("depth", "k1", "k2")]))
    ends = (ended.groupBy("depth", "k1", "k2", F.floor(F.col("conv") / block).alias("part"))
            .agg(F.sort_array(F.collect_list("conv")).alias("conv_ids")))
    return Trie(nodes, ends)
