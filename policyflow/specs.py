"""Declarative description of the policy feed and the six stored tables.

Everything the operators need to know about an entity lives here: its stored
schema, its match key, the columns compared on update and the feed columns it
is cut from.  The operators themselves are generic over these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Missing-value tokens of the feed: a raw value equal to one of these
# (case-sensitive, untrimmed) means "no value".
NULL_TOKENS = (
    "", "NA", "N/A", "None", "null", "NULL", "nan", "NaN", "n/a", "#N/A",
    "#N/A N/A", "#NA", "<NA>", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND",
    "-1.#QNAN",
)

# Characters deleted from every feed value before matching (ASCII apostrophe).
STRIPPED_CHARS = "'"

# The 27 data columns of the feed, in delivery (and report) order.
FEED_COLUMNS = (
    "policy_number", "policy_start_date", "policy_end_date", "policy_type",
    "insured_name", "insured_gender", "insured_age", "insured_address",
    "insured_city", "insured_state", "insured_postal_code", "insured_country",
    "insurance_company", "agent_name", "agent_email", "agent_phone",
    "premium_amount", "deductible_amount", "coverage_limit", "claim_date",
    "claim_amount", "claim_description", "claim_status", "payment_status",
    "payment_date", "payment_amount", "payment_method",
)

DATE_COLUMNS = ("policy_start_date", "policy_end_date", "claim_date", "payment_date")
INT_COLUMNS = ("insured_age", "insured_postal_code")
AMOUNT_COLUMNS = (
    "premium_amount", "deductible_amount", "coverage_limit", "claim_amount",
    "payment_amount",
)
# Columns a feed row cannot do without.
REQUIRED_FEED_COLUMNS = (
    "policy_number", "policy_type", "agent_email", "policy_start_date",
    "policy_end_date", "claim_date", "payment_date",
)

AMOUNT_TYPE = T.DecimalType(18, 2)

FEED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)

# All-string schema of one delivered CSV file (file name comes from the path).
FEED_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])


def _feed_type(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.DateType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in AMOUNT_COLUMNS:
        return AMOUNT_TYPE
    return T.StringType()


CLEAN_FEED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, _feed_type(c)) for c in FEED_COLUMNS]
)


def _table(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.StringType())]
        + [T.StructField(n, t) for n, t in fields]
        + [T.StructField("created_at", T.TimestampNTZType()),
           T.StructField("updated_at", T.TimestampNTZType())]
    )


S, D, I = T.StringType(), T.DateType(), T.IntegerType()

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "insured": _table(
        ("insured_name", S), ("insured_gender", S), ("insured_age", I),
        ("insured_address", S), ("insured_city", S), ("insured_state", S),
        ("insured_postal_code", I), ("insured_country", S), ("insurance_company", S),
    ),
    "agents": _table(("agent_name", S), ("agent_email", S), ("agent_phone", S)),
    "policies": _table(
        ("policy_number", S), ("policy_start_date", D), ("policy_end_date", D),
        ("policy_type", S), ("insured_id", S), ("agent_id", S),
    ),
    "payments": _table(
        ("policy_id", S), ("payment_status", S), ("payment_date", D),
        ("payment_amount", AMOUNT_TYPE), ("payment_method", S),
    ),
    "claims": _table(
        ("policy_id", S), ("claim_date", D), ("claim_amount", AMOUNT_TYPE),
        ("claim_description", S), ("claim_status", S),
    ),
    "premium": _table(
        ("policy_id", S), ("premium_amount", AMOUNT_TYPE),
        ("deductible_amount", AMOUNT_TYPE), ("coverage_limit", AMOUNT_TYPE),
    ),
}

TABLES = ("insured", "agents", "policies", "payments", "claims", "premium")
PARENT_TABLES = ("insured", "agents", "policies")
CHILD_TABLES = ("payments", "claims", "premium")


@dataclass(frozen=True)
class Dimension:
    """An upserted table: matched on `key`, updated when `compared` differ."""

    table: str
    entity: str
    key: str
    compared: tuple[str, ...]


@dataclass(frozen=True)
class Child:
    """An insert-only table hanging off a policy: one row per feed row."""

    table: str
    payload: tuple[str, ...]


INSURED = Dimension(
    "insured", "insured", "insured_name",
    ("insured_gender", "insured_age", "insured_address", "insured_city",
     "insured_state", "insured_postal_code", "insured_country", "insurance_company"),
)
AGENTS = Dimension("agents", "agent", "agent_email", ("agent_name", "agent_phone"))
POLICIES = Dimension(
    "policies", "policy", "policy_number",
    ("policy_start_date", "policy_end_date", "policy_type", "insured_id", "agent_id"),
)
DIMENSIONS = {d.table: d for d in (INSURED, AGENTS, POLICIES)}

PAYMENTS = Child("payments", ("payment_status", "payment_date", "payment_amount", "payment_method"))
CLAIMS = Child("claims", ("claim_date", "claim_amount", "claim_description", "claim_status"))
PREMIUM = Child("premium", ("premium_amount", "deductible_amount", "coverage_limit"))
CHILDREN = {c.table: c for c in (PAYMENTS, CLAIMS, PREMIUM)}

# Columns of a feed row whose disagreement within one delivery makes a match
# key conflicting.  The policy version is judged on the feed's own columns.
CONFLICT_COLUMNS = {
    "insured": ("insured_name", INSURED.compared),
    "agent": ("agent_email", ("agent_name", "agent_phone")),
    "policy": ("policy_number",
               ("policy_start_date", "policy_end_date", "policy_type", "insured_name",
                "agent_email")),
}

# Required (NOT NULL) columns of the stored tables.
REQUIRED_COLUMNS = {
    "insured": ("id", "created_at", "updated_at"),
    "agents": ("id", "agent_email", "created_at", "updated_at"),
    "policies": ("id", "policy_number", "policy_start_date", "policy_end_date",
                 "policy_type", "insured_id", "agent_id", "created_at", "updated_at"),
    "payments": ("id", "policy_id", "payment_date", "created_at", "updated_at"),
    "claims": ("id", "policy_id", "claim_date", "created_at", "updated_at"),
    "premium": ("id", "policy_id", "created_at", "updated_at"),
}

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = (
    ("policies", "insured_id", "insured"),
    ("policies", "agent_id", "agents"),
    ("payments", "policy_id", "policies"),
    ("claims", "policy_id", "policies"),
    ("premium", "policy_id", "policies"),
)

# Match keys assumed unique in the stored tables.
MATCH_KEYS = {"insured": "insured_name", "agents": "agent_email", "policies": "policy_number"}

DEFAULT_CUTOFF = "2023-07-01"
