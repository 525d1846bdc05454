"""Within-delivery consistency: exact repeats and conflicting match keys.

A load must not guess which of two disagreeing lines of one delivery is right,
so every line whose insured name, agent email or policy number carries more
than one version in its delivery is quarantined.  Conflicts are found with two
aggregations (distinct versions, then versions per key), both combined map-side
so a key carried by a third of all lines costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow.operators.validate import FAILURES, LINE, validate_feed
from policyflow.specs import CLEAN_FEED_SCHEMA, CONFLICT_COLUMNS, FEED_COLUMNS, FEED_CSV_SCHEMA, FEED_SCHEMA

NUMBER = "_number"  # tells the lines of a load apart
FEW = 1_000_000  # numbers of lines in conflict that fit into every task's memory (some 20 MB)

REASONS = T.ArrayType(T.StructType([
    T.StructField(c, T.StringType()) for c in ("column_name", "reason", "raw_value")]))
# A line held back: as delivered, with all reasons.
HELD_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("reasons", REASONS)])


def conflicting_match_keys(clean: DataFrame) -> DataFrame:
    """(file_name, entity, key_value, rows, versions) of keys with two or more versions.

    `clean` holds validated feed rows; NULL is a key of its own and exact
    repeats count as one version.
    """
    parts = []
    for entity, (key, values) in CONFLICT_COLUMNS.items():
        per_version = clean.groupBy("file_name", key, *values).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_version.groupBy("file_name", key)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") >= 2)
            .select("file_name", F.lit(entity).alias("entity"),
                    F.col(key).cast("string").alias("key_value"), "rows", "versions")
        )
    return reduce(DataFrame.unionByName, parts)


def _keys_in_conflict(clean: DataFrame) -> DataFrame:
    """(file_name, entity, key_value) of the keys that `conflicting_match_keys` counts.

    Versions are told apart by two 64-bit hashes, so that a key takes one small row per
    task and one shuffle, however long its values are.
    """
    parts = []
    for entity, (key, values) in CONFLICT_COLUMNS.items():
        # Hashes pass over NULL, so each value comes with a mark.
        version = [x for c in values for x in (F.col(c).isNull(), F.col(c))]
        hashes = {"_h1": F.xxhash64(*version), "_h2": F.xxhash64(F.lit(1), *reversed(version))}
        differ = [F.min(h) != F.max(h) for h in hashes]
        parts.append(
            clean.select("file_name", F.col(key).cast("string").alias("key_value"), *[h.alias(n) for n, h in hashes.items()])
            .groupBy("file_name", "key_value").agg((differ[0] | differ[1]).alias("differ")).filter("differ")
            .select("file_name", F.lit(entity).alias("entity"), "key_value"))
    return reduce(DataFrame.unionByName, parts)


def kept_rows(clean: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Clean rows none of whose match keys conflict within their delivery."""
    if conflicts is None:
        conflicts = conflicting_match_keys(clean)
    kept = clean
    for entity, (key, _) in CONFLICT_COLUMNS.items():
        keys = conflicts.filter(F.col("entity") == entity).select(
            F.col("file_name").alias("_qf"), F.col("key_value").alias("_qk"))
        cond = (kept["file_name"] == keys["_qf"]) & kept[key].eqNullSafe(keys["_qk"])
        kept = kept.join(keys, cond, "left_anti")
    return kept


def sort_out(feed: DataFrame, folder: str) -> DataFrame:
    """The lines a load can use, typed.

    The others are held back for invalid values or for match keys in conflict; they
    stay under the new folder `folder`, whole and with all their reasons
    (`held_lines`).  Every line is parsed once.
    """
    spark = feed.sparkSession
    validated = validate_feed(feed).withColumn(NUMBER, F.monotonically_increasing_id())
    # A delivered text is stored only where the typed value does not give it back.
    typed, text = {c: F.col(c).cast("string") for c in FEED_COLUMNS}, F.col(LINE).getField
    validated = validated.withColumn(LINE, F.struct(*[
        F.when(~text(c).eqNullSafe(typed[c]), text(c)).alias(c) for c in FEED_COLUMNS]))
    validated.write.parquet(f"{folder}/validated")
    marked = spark.read.schema(validated.schema).parquet(f"{folder}/validated")
    clean = marked.filter(F.size(FAILURES) == 0)
    conflicts = _keys_in_conflict(clean)
    conflicts.write.parquet(f"{folder}/conflicts")
    conflicts = spark.read.schema(conflicts.schema).parquet(f"{folder}/conflicts")

    # Only ids and match keys are joined with the conflicts, and only lines in conflict with whole lines.
    named = clean.select(NUMBER, "file_name", *[key for key, _ in CONFLICT_COLUMNS.values()])
    reasons = []
    for entity, (key, _) in CONFLICT_COLUMNS.items():
        keys = conflicts.filter(F.col("entity") == entity).select(
            F.col("file_name").alias("_qf"), F.col("key_value").alias("_qk"), F.lit(True).alias(f"_{entity}"))
        named = named.join(keys, (named["file_name"] == keys["_qf"]) & named[key].eqNullSafe(keys["_qk"]),
                           "left").drop("_qf", "_qk")
        reasons.append(F.when(F.col(f"_{entity}"), F.struct(
            F.lit(key).alias("column_name"), F.lit("conflict").alias("reason"),
            F.coalesce(text(key), typed[key]).alias("raw_value"))))
    flags = [f"_{entity}" for entity in CONFLICT_COLUMNS]
    flagged = named.select(NUMBER, *flags).filter(F.coalesce(*flags))
    flagged.write.parquet(f"{folder}/conflicting")
    flagged = spark.read.schema(flagged.schema).parquet(f"{folder}/conflicting")
    found = F.when(F.size(FAILURES) > 0, F.col(FAILURES)).otherwise(F.array_compact(F.array(*reasons)))
    whole = F.struct(*[F.coalesce(text(c), typed[c]).alias(c) for c in FEED_COLUMNS]).alias(LINE)
    held = (F.size(FAILURES) > 0) | F.coalesce(*flags, F.lit(False))
    lines = lambda rows: rows.select(*CLEAN_FEED_SCHEMA.names, whole, found.alias("reasons"), held.alias("held"))
    if flagged.count() > FEW:
        kept = lines(marked.join(flagged, NUMBER, "left")).withColumn(LINE, F.when(F.col("held"), F.col(LINE)))
        kept.write.partitionBy("held").parquet(f"{folder}/lines")
        return spark.read.schema(kept.schema).parquet(f"{folder}/lines").filter(~F.col("held")).select(*CLEAN_FEED_SCHEMA.names)
    # So few that every reader can leave them out: the lines need not be written again.
    flagged = F.broadcast(flagged)
    lines(marked.join(flagged, NUMBER, "left").filter(held)).write.partitionBy("held").parquet(f"{folder}/lines")
    return clean.join(flagged.select(NUMBER), NUMBER, "left_anti").select(*CLEAN_FEED_SCHEMA.names)


def held_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that `sort_out` held back under `folder`."""
    stored = T.StructType([T.StructField("received_at", T.TimestampType()), T.StructField("file_name", T.StringType()),
                           T.StructField(LINE, FEED_CSV_SCHEMA), T.StructField("reasons", REASONS),
                           T.StructField("held", T.BooleanType())])
    return (spark.read.schema(stored).parquet(f"{folder}/lines").filter("held")
            .select("file_name", "received_at", f"{LINE}.*", "reasons"))


def duplicate_feed_rows(feed: DataFrame) -> DataFrame:
    """Distinct raw feed rows occurring two or more times in the same delivery."""
    return (
        feed.groupBy("file_name", "received_at", *FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("file_name", "policy_number", "copies")
    )
