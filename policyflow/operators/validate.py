"""Feed validation: typed, cleaned rows and the quarantine of rejected ones.

Narrow projections do all the work: every value is cleaned (null tokens, then
apostrophes), parsed to its declared type, and the failures of a row are
collected into an array of (column_name, reason).  Valid rows have an empty
array; rejects explode it.  No shuffle is involved, so validation scales with
the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.cleaning import (
    canonical_digits, clean_text, parse_amount, parse_date, parse_int,
)
from policyflow.specs import (
    AMOUNT_COLUMNS, CLEAN_FEED_SCHEMA, DATE_COLUMNS, FEED_COLUMNS, INT_COLUMNS,
    REQUIRED_FEED_COLUMNS,
)

FAILURES = "_failures"
LINE = "_line"  # the 27 delivered values as they came
# A nondeterministic column keeps a filter that reads it above the projection;
# below it, the filter would parse every value again.
BARRIER = "_task"


def _typed(name: str, cleaned: Column) -> Column | None:
    if name in DATE_COLUMNS:
        return parse_date(cleaned)
    if name in INT_COLUMNS:
        return parse_int(cleaned)
    if name in AMOUNT_COLUMNS:
        return parse_amount(cleaned)
    if name == "policy_number":
        return canonical_digits(cleaned)
    return None


def validate_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with typed, cleaned columns and a `_failures` array.

    `_failures` holds one struct(column_name, reason, raw_value) per failing
    column: reason 'null' for a required column that is NULL after cleaning,
    else 'type' for a non-NULL value that does not convert.  `_line` keeps the
    delivered texts for the quarantine.
    """
    # In steps, so that later ones read a cleaned or parsed value instead of working it out again.
    text = "_text_{}".format
    cleaned = feed.select("file_name", "received_at", F.struct(*FEED_COLUMNS).alias(LINE),
                          *[clean_text(F.col(c)).alias(text(c)) for c in FEED_COLUMNS])
    typed = {c: _typed(c, F.col(text(c))) for c in FEED_COLUMNS}
    values = [(F.col(text(c)) if v is None else v).cast(CLEAN_FEED_SCHEMA[c].dataType).alias(c) for c, v in typed.items()]
    parsed = cleaned.select("file_name", "received_at", *values, LINE, *[text(c) for c in FEED_COLUMNS])

    failures, failed = [], F.lit(False)
    for name in FEED_COLUMNS:
        missing = F.col(text(name)).isNull()
        reason = F.when(missing, F.lit("null")) if name in REQUIRED_FEED_COLUMNS else F.when(missing, None)
        if typed[name] is not None:
            reason = reason.when(F.col(name).isNull(), F.lit("type"))
        elif name not in REQUIRED_FEED_COLUMNS:
            continue
        bad = F.col(text(name)).isNull() if name in REQUIRED_FEED_COLUMNS else F.lit(False)
        if typed[name] is not None:
            bad = bad | (F.col(text(name)).isNotNull() & F.col(name).isNull())
        failed = failed | bad
        failures.append(F.when(reason.isNotNull(), F.struct(
            F.lit(name).alias("column_name"), reason.alias("reason"), F.col(LINE).getField(name).alias("raw_value"))))
    # Most lines pass: the array is slow to make, so it is made only for those that do not.
    none = F.array().cast("array<struct<column_name:string,reason:string,raw_value:string>>")
    found = F.when(failed, F.array_compact(F.array(*failures))).otherwise(none)
    return parsed.select(
        "file_name", "received_at", *FEED_COLUMNS, found.alias(FAILURES), LINE,
        F.spark_partition_id().alias(BARRIER),
    )


def _with_failures(validated: DataFrame, wanted: bool) -> DataFrame:
    failed = F.size(FAILURES) > 0
    return validated.filter((F.col(BARRIER) >= 0) & (failed if wanted else ~failed))


def valid_rows(validated: DataFrame) -> DataFrame:
    """The rows of an already validated feed that pass."""
    return _with_failures(validated, False).select(*CLEAN_FEED_SCHEMA.names)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Typed, cleaned feed rows that pass validation; repeated rows stay repeated."""
    return valid_rows(validate_feed(feed))


def rejects_of(validated: DataFrame) -> DataFrame:
    """Quarantine rows of an already validated feed."""
    return (
        _with_failures(validated, True)
        .select("file_name", "received_at", F.col(LINE).getField("policy_number").alias("policy_number"),
                F.explode(FAILURES).alias("f"))
        .select("file_name", "received_at", "policy_number",
                F.col("f.column_name").alias("column_name"),
                F.col("f.reason").alias("reason"),
                F.col("f.raw_value").alias("raw_value"))
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """One row per (rejected feed row, failing column) with the raw text of that column."""
    return rejects_of(validate_feed(feed))
