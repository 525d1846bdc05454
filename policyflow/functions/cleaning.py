"""Column expressions that clean and type raw feed text.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.  Each parser returns NULL for text it cannot
read; callers compare input and output nullness to tell a failed value from a
missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyflow.specs import AMOUNT_TYPE, NULL_TOKENS, STRIPPED_CHARS

# Shape of a month/day/year date: one or two digits, '/', one or two digits, '/', four digits.
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# Whole number text: digits, optionally followed by an all-zero fraction.
INT_PATTERN = r"^\d+(\.0+)?\z"
# Plain decimal text with at most two decimals.
AMOUNT_PATTERN = r"^\d+(\.\d{1,2})?\z"


def null_tokens_to_null(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the value equals a missing-value token exactly, else the value."""
    return F.when(~c.isin(*tokens), c)


def strip_chars(c: Column, chars: str = STRIPPED_CHARS) -> Column:
    """Delete every occurrence of each character in `chars`."""
    # `replace` searches for the character; `translate` looks up each one of the text, several times slower.
    for char in chars:
        c = F.replace(c, F.lit(char), F.lit(""))
    return c


def clean_text(c: Column) -> Column:
    """The feed's text cleaning: null tokens first, then apostrophes deleted."""
    return strip_chars(null_tokens_to_null(c))


def parse_date(c: Column) -> Column:
    """Date from m/d/yyyy (one- or two-digit month and day) or yyyy-mm-dd.

    Impossible dates such as 2/31/2023 give NULL.
    """
    return (
        F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    )


def _whole_part(c: Column) -> Column:
    """The text before the first point."""
    return F.substring_index(c, ".", 1)


def canonical_digits(c: Column) -> Column:
    """Canonical text of a whole number: digits without leading zeros.

    NULL unless the text is digits with an optional all-zero fraction.
    """
    digits = F.ltrim(_whole_part(c), F.lit("0"))
    return F.when(c.rlike(INT_PATTERN), F.when(digits == "", F.lit("0")).otherwise(digits))


def parse_int(c: Column) -> Column:
    """Integer from whole-number text ('042', '42.0'); NULL for fractions, junk or overflow."""
    return F.when(c.rlike(INT_PATTERN), _whole_part(c)).try_cast("int")


def parse_amount(c: Column) -> Column:
    """decimal(18,2) from plain decimal text with at most two decimals."""
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(AMOUNT_TYPE))


def variant_key(c: Column) -> Column:
    """Loose match key: apostrophes deleted, white space collapsed and trimmed, lower case."""
    spaced = F.regexp_replace(strip_chars(c), r"\s+", " ")
    return F.lower(F.regexp_replace(spaced, r"^ | $", ""))


def us_date_text(c: Column) -> Column:
    """Date rendered as dd/MM/yyyy with zero padding."""
    return F.date_format(c, "dd/MM/yyyy")


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp (an instant) as UTC wall-clock time without zone, whatever the session zone."""
    seconds = (F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
