"""Exact duplicates of whole texts, with frequent texts handled apart from the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.staging import staged

# Runs of two or more separators, or one that is not a space already.
# Replacing these by one space is the same as replacing every run.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     frequent: int = 1_000, tracked: int = 20_000) -> DataFrame:
    """Groups of equal texts: (id, keep_id, group_size, kept, text_sha256), one row per row.

    Texts are equal when they are identical after each run of white space is
    read as one space; a null text counts as empty.  The row with the smallest
    id stays.  Rows that repeat that id all stay, rows without an id are never
    kept unless their whole group has none.  An empty table gives an empty result.

    A Misra-Gries summary with `tracked` counters names the digests that may be
    frequent: none above rows / `tracked` is missed.  The groups of the top
    `frequent` of them are counted exactly (combined before the shuffle) and
    broadcast, at most `frequent` rows, so their members never meet in one task.
    All other digests are grouped by an ordinary shuffle.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), _UNEVEN_SPACE, " ")
    digests = staged(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")),
                     "text-digests")

    top = digests.select(F.xxhash64("digest").alias("h")).agg(
        F.expr(f"approx_top_k(h, {frequent}, {tracked})").alias("top"))
    names = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("h"))
    winners = (digests.withColumn("h", F.xxhash64("digest"))
               .join(F.broadcast(names), "h", "left_semi")
               .groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
               .filter("group_size > 1")
               .orderBy(F.desc("group_size"), "digest").limit(frequent))
    winners = staged(winners, "frequent-texts")

    known = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(winners), "digest", "left_anti")
            .withColumn("keep_id", F.min("id").over(same))
            .withColumn("group_size", F.count("*").over(same)))
    return known.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
