"""The corpus operators applied to whole tables with production parameters.

Each function takes (spark, data_dir) and reads `<data_dir>/documents.parquet`
or the table it names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm import (
    bpe, decontamination, exact_dedup, line_dedup, personal_data, prefix_trie, quality, similarity_join,
    substring_dedup, suffix_dedup, token_counts, warc, whitening,
)
from policyflow.llm.staging import read_table
from policyflow.session import new_work_dir


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that passages of 50 words repeated from earlier documents take up, and what is left."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, also with other numbers or names."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and their decoding, as digests."""
    found = bpe.encode_documents(read_table(spark, data_dir, "documents"), bpe.default_vocabulary())
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~quality.held_out())
    scored = quality.score(docs.select("doc_id", "text", "n_chars"), quality.train(docs, labels))
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back: one row per record."""
    files = warc.write_archives(read_table(spark, data_dir, "pages"), new_work_dir(spark, "archives"))
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    return warc.read_archives(spark, files).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    of_kind = lambda spans, kind: f"filter({spans}, s -> s.kind = '{kind}')"

    def listed(spans: str) -> Column:
        parts = ", ".join(f"array_sort({of_kind(spans, k)}, (a, b) -> a.start - b.start)" for k in personal_data.KINDS)
        return F.expr(f"array_join(transform(concat({parts}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    return (found.withColumn("every", F.concat("base", "found"))
            .select("doc_id", *(F.expr(f"cast(size({of_kind('base', k)}) AS long)").alias(f"n_{k}")
                                for k in personal_data.KINDS),
                    F.sha2(listed("base"), 256).alias("base_sha256"), listed("every").alias("spans")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that are equal or similar to an earlier one."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by 85 % of their 4-word shingles, with each one's component."""
    return similarity_join.similar_documents(read_table(spark, data_dir, "documents"), length=4, percent=85)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that strings of 100 bytes repeated from earlier places take up, and what is left."""
    found = suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, one row each.

    `deviation` is null where it does not fit a long.
    """
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained",
        "identity_error")


def token_sizes(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    found = token_counts.count_tokens(read_table(spark, data_dir, "documents"), bpe.default_vocabulary())
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each key; its parts follow one another, so no list is held whole."""
    key, digest = None, None
    row = lambda: pa.RecordBatch.from_pylist(
        [dict(zip(("depth", "k1", "k2"), key), ends_sha256=digest.hexdigest())])
    for batch in batches:
        for *own, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "k1", "k2", "ids"))):
            if own != key:
                if key is not None:
                    yield row()
                key, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
    if key is not None:
        yield row()


def shared_prefixes(turns: DataFrame, members: DataFrame | None = None, block: int = 1024) -> DataFrame:
    """Every distinct beginning of the conversations, with its subtree's totals and a digest of those ending there."""
    trie = prefix_trie.build_trie(turns, members, block)
    key = ["depth", "k1", "k2"]
    ends = (trie.ends.select(*key, "part", F.array_join("conv_ids", ",").alias("ids"))
            .repartition(*key).sortWithinPartitions(*key, "part")
            .mapInArrow(_digests, "depth long, k1 long, k2 long, ends_sha256 string"))
    return trie.nodes.join(ends, key, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
