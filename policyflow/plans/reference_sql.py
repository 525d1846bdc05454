"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant computes one query's result with default parameters over the
tables registered as views under their own names.  They are written
independently of the Spark jobs, as plain set logic, and the tests compare
the jobs with them.  The feed-cleaning rules are spelled out once below and
shared by the queries that start from valid feed rows.
"""

from __future__ import annotations

from policyflow.specs import (
    AMOUNT_COLUMNS, DATE_COLUMNS, FEED_COLUMNS, INT_COLUMNS, NULL_TOKENS, REQUIRED_FEED_COLUMNS,
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _cleaned(c: str) -> str:
    return f"replace(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END, '''', '')"


def _typed(c: str, x: str) -> str | None:
    if c in DATE_COLUMNS:
        return (f"CASE WHEN regexp_full_match({x}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
                f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) "
                f"WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
                f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")
    digits = (f"CASE WHEN regexp_full_match({x}, '\\d+(\\.0+)?') THEN "
              f"CASE WHEN ltrim(split_part({x}, '.', 1), '0') = '' THEN '0' "
              f"ELSE ltrim(split_part({x}, '.', 1), '0') END END")
    if c in INT_COLUMNS:
        return f"TRY_CAST({digits} AS INTEGER)"
    if c == "policy_number":
        return digits
    if c in AMOUNT_COLUMNS:
        return f"CASE WHEN regexp_full_match({x}, '\\d+(\\.\\d{{1,2}})?') THEN TRY_CAST({x} AS DECIMAL(18,2)) END"
    return None


def _validated_cte() -> str:
    """`cleaned`: text after null tokens and apostrophes; `validated`: typed values and reasons."""
    cleaned = ",\n    ".join(f"{_cleaned(c)} AS x_{c}" for c in FEED_COLUMNS)
    cols, reasons = [], []
    for c in FEED_COLUMNS:
        t = _typed(c, f"x_{c}")
        cols.append(f"{t if t else f'x_{c}'} AS {c}")
        checks = []
        if c in REQUIRED_FEED_COLUMNS:
            checks.append(f"WHEN x_{c} IS NULL THEN 'null'")
        if t:
            checks.append(f"WHEN x_{c} IS NOT NULL AND ({t}) IS NULL THEN 'type'")
        if checks:
            reasons.append(f"CASE {' '.join(checks)} END AS why_{c}")
    raw = ", ".join(f"{c} AS raw_{c}" for c in FEED_COLUMNS)
    return (
        f"cleaned AS (SELECT file_name, received_at, {raw},\n    {cleaned}\n  FROM policy_feed),\n"
        f"validated AS (SELECT file_name, received_at, raw_policy_number,\n    "
        + ",\n    ".join(cols + reasons) + "\n  FROM cleaned)"
    )


_REASON_COLUMNS = [c for c in FEED_COLUMNS if c in REQUIRED_FEED_COLUMNS or _typed(c, "x") is not None]
_VALID = " AND ".join(f"why_{c} IS NULL" for c in _REASON_COLUMNS)
_CLEAN_COLS = ", ".join(["file_name", "received_at", *FEED_COLUMNS])

VALIDATED_CTE = _validated_cte()
CLEAN_CTE = f"{VALIDATED_CTE},\nclean AS (SELECT {_CLEAN_COLS} FROM validated WHERE {_VALID})"

CLEAN_FEED_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"

# Rejects show the raw text beside the reasons, so validated carries it along.
_VALIDATED_WITH_RAW = VALIDATED_CTE.replace(
    "validated AS (SELECT file_name, received_at, raw_policy_number,",
    "validated AS (SELECT file_name, received_at, raw_policy_number, "
    + ", ".join(f"raw_{c}" for c in FEED_COLUMNS) + ",")
FEED_REJECTS_SQL = f"WITH {_VALIDATED_WITH_RAW}\n" + "\nUNION ALL\n".join(
    f"SELECT file_name, received_at, raw_policy_number AS policy_number, '{c}' AS column_name, "
    f"why_{c} AS reason, raw_{c} AS raw_value FROM validated WHERE why_{c} IS NOT NULL"
    for c in _REASON_COLUMNS
)

DUPLICATE_FEED_ROWS_SQL = f"""
SELECT file_name, policy_number, count(*) AS copies
FROM policy_feed GROUP BY ALL HAVING count(*) >= 2
""".replace("GROUP BY ALL", "GROUP BY file_name, received_at, " + ", ".join(FEED_COLUMNS))

_INSURED_VALS = ("insured_gender, insured_age, insured_address, insured_city, insured_state, "
                 "insured_postal_code, insured_country, insurance_company")
_CONFLICTS = f"""
conflicts AS (
  SELECT file_name, 'insured' AS entity, CAST(insured_name AS VARCHAR) AS key_value,
         count(*) AS rows, count(DISTINCT ({_INSURED_VALS})) AS versions
  FROM clean GROUP BY file_name, insured_name HAVING count(DISTINCT ({_INSURED_VALS})) >= 2
  UNION ALL
  SELECT file_name, 'agent', agent_email, count(*), count(DISTINCT (agent_name, agent_phone))
  FROM clean GROUP BY file_name, agent_email HAVING count(DISTINCT (agent_name, agent_phone)) >= 2
  UNION ALL
  SELECT file_name, 'policy', policy_number, count(*),
         count(DISTINCT (policy_start_date, policy_end_date, policy_type, insured_name, agent_email))
  FROM clean GROUP BY file_name, policy_number
  HAVING count(DISTINCT (policy_start_date, policy_end_date, policy_type, insured_name, agent_email)) >= 2
),
kept AS (
  SELECT * FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM conflicts q WHERE q.entity = 'insured' AND q.file_name = c.file_name
                    AND q.key_value IS NOT DISTINCT FROM c.insured_name)
    AND NOT EXISTS (SELECT 1 FROM conflicts q WHERE q.entity = 'agent' AND q.file_name = c.file_name
                    AND q.key_value = c.agent_email)
    AND NOT EXISTS (SELECT 1 FROM conflicts q WHERE q.entity = 'policy' AND q.file_name = c.file_name
                    AND q.key_value = c.policy_number)
)"""

CONFLICTING_MATCH_KEYS_SQL = f"WITH {CLEAN_CTE},{_CONFLICTS}\nSELECT * FROM conflicts"

_VARIANT = "lower(trim(regexp_replace(replace(raw, '''', ''), '\\s+', ' ', 'g')))"
KEY_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, {_VARIANT} AS variant_key, count(DISTINCT raw) AS spellings,
       count(*) AS rows
FROM (SELECT CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS raw FROM policy_feed)
WHERE raw IS NOT NULL GROUP BY 2 HAVING count(DISTINCT raw) >= 2"""
    for entity, col in (("insured", "insured_name"), ("agent", "agent_email"))
)

LATE_DELIVERIES_SQL = """
WITH d AS (
  SELECT file_name, max(received_at) AS received_at,
         CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS business_day
  FROM policy_feed GROUP BY file_name)
SELECT a.file_name, a.business_day, a.received_at,
       CAST(date_diff('day', a.business_day, CAST(timezone('UTC', a.received_at) AS DATE)) AS INTEGER) AS days_late
FROM d a
WHERE a.received_at > (SELECT min(b.received_at) FROM d b WHERE b.business_day > a.business_day)
"""

DELIVERY_QUALITY_SQL = f"""
WITH {CLEAN_CTE},{_CONFLICTS},
lines AS (SELECT file_name, count(*) AS rows FROM policy_feed GROUP BY file_name),
valid AS (SELECT file_name, count(*) AS n, count(DISTINCT policy_number) AS p FROM clean GROUP BY file_name),
rep AS (SELECT file_name, sum(n - 1) AS r FROM (
          SELECT file_name, count(*) AS n FROM policy_feed
          GROUP BY file_name, received_at, {", ".join(FEED_COLUMNS)}) GROUP BY file_name),
conf AS (SELECT file_name, count(*) AS k FROM conflicts GROUP BY file_name)
SELECT l.file_name, l.rows, coalesce(v.n, 0) AS valid_rows, l.rows - coalesce(v.n, 0) AS rejected_rows,
       CAST(coalesce(r.r, 0) AS BIGINT) AS repeat_rows, coalesce(c.k, 0) AS conflicting_keys,
       coalesce(v.p, 0) AS distinct_policies
FROM lines l LEFT JOIN valid v USING (file_name) LEFT JOIN rep r USING (file_name)
LEFT JOIN conf c USING (file_name)
"""

_VERSION = ("policy_start_date, policy_end_date, policy_type, insured_name, " + _INSURED_VALS
            + ", agent_name, agent_email, agent_phone")

POLICY_DELIVERY_HISTORY_SQL = f"""
WITH {CLEAN_CTE}
SELECT policy_number,
       arg_min(file_name, (received_at, file_name)) AS first_file,
       arg_max(file_name, (received_at, file_name)) AS last_file,
       count(DISTINCT file_name) AS deliveries, count(*) AS rows,
       count(DISTINCT ({_VERSION})) AS versions
FROM clean GROUP BY policy_number
"""

LATEST_FEED_VERSION_SQL = f"""
WITH {CLEAN_CTE},
v AS (SELECT DISTINCT policy_number, file_name, received_at, {_VERSION} FROM clean),
latest AS (SELECT policy_number, max((received_at, file_name)) AS m FROM v GROUP BY policy_number)
SELECT v.policy_number, v.file_name, v.received_at, {", ".join("v." + c.strip() for c in _VERSION.split(","))}
FROM v JOIN latest l ON l.policy_number = v.policy_number AND (v.received_at, v.file_name) = l.m
"""


def _uuid_sql(*parts: str) -> str:
    encoded = ", ".join(parts[:1] + tuple(f"coalesce('v' || CAST({p} AS VARCHAR), 'n')" for p in parts[1:]))
    h = f"md5(concat_ws(chr(31), {encoded}))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
            f"substr({h}, 17, 4), substr({h}, 21, 12))")


STABLE_IDS_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, key_value, {_uuid_sql(repr(entity), 'key_value')} AS id "
    f"FROM (SELECT DISTINCT CAST({key} AS VARCHAR) AS key_value FROM clean)"
    for entity, key in (("insured", "insured_name"), ("agent", "agent_email"), ("policy", "policy_number"))
)

DETECT_DATE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) > 0 AND count(*) FILTER (WHERE NOT coalesce(regexp_full_match(replace({c}, '''', ''),
           '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}'), false)) = 0 AS is_date,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(replace({c}, '''', ''),
           '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}'), false)) AS bad_values
FROM policy_feed"""
    for c in FEED_COLUMNS
)

RESOLVE_FOREIGN_KEYS_SQL = f"""
WITH {CLEAN_CTE},
i AS (SELECT insured_name, min(id) AS id FROM insured GROUP BY insured_name),
a AS (SELECT agent_email, min(id) AS id FROM agents GROUP BY agent_email),
p AS (SELECT policy_number, min(id) AS id FROM policies GROUP BY policy_number)
SELECT c.file_name, c.policy_number, c.insured_name, c.agent_email,
       i.id AS insured_id, a.id AS agent_id, p.id AS policy_id
FROM clean c
LEFT JOIN i ON i.insured_name IS NOT DISTINCT FROM c.insured_name
LEFT JOIN a ON a.agent_email = c.agent_email
LEFT JOIN p ON p.policy_number = c.policy_number
"""

_FIRST_FILE = ("(SELECT file_name FROM policy_feed GROUP BY file_name "
               "ORDER BY max(received_at), file_name LIMIT 1)")

RECONCILE_POLICIES_SQL = f"""
WITH {CLEAN_CTE},
inc AS (SELECT policy_number, count(*) AS n FROM clean WHERE file_name = {_FIRST_FILE} GROUP BY policy_number),
st AS (SELECT policy_number, count(*) AS n FROM policies GROUP BY policy_number)
SELECT coalesce(inc.policy_number, st.policy_number) AS policy_number,
       CASE WHEN st.n IS NULL THEN 'new' WHEN inc.n IS NULL THEN 'absent' ELSE 'matched' END AS status,
       coalesce(st.n, 0) AS stored_rows, coalesce(inc.n, 0) AS incoming_rows
FROM inc FULL OUTER JOIN st ON inc.policy_number IS NOT DISTINCT FROM st.policy_number
"""

POLICIES_ABSENT_FROM_FEED_SQL = f"""
WITH {CLEAN_CTE}
SELECT * FROM policies p
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.policy_number = p.policy_number)
"""

_CHILD_PAYLOAD = {
    "payments": ("payment_status", "payment_date", "payment_amount", "payment_method"),
    "claims": ("claim_date", "claim_amount", "claim_description", "claim_status"),
    "premium": ("premium_amount", "deductible_amount", "coverage_limit"),
}

IGNORED_CHILD_AMENDMENTS_SQL = f"WITH {CLEAN_CTE},{_CONFLICTS},\n" + (
    "pairs AS (SELECT k.*, p.id AS policy_id FROM kept k JOIN policies p ON p.policy_number = k.policy_number)\n"
) + "\nUNION ALL\n".join(
    f"""SELECT x.file_name, '{t}' AS table_name, x.policy_id, x.policy_number FROM pairs x
WHERE EXISTS (SELECT 1 FROM {t} s WHERE s.policy_id = x.policy_id)
  AND NOT EXISTS (SELECT 1 FROM {t} s WHERE s.policy_id = x.policy_id AND """
    + " AND ".join(f"s.{c} IS NOT DISTINCT FROM x.{c}" for c in cols) + ")"
    for t, cols in _CHILD_PAYLOAD.items()
)

_REPORT_SELECT = """
SELECT p.policy_number, strftime(p.policy_start_date, '%d/%m/%Y') AS policy_start_date,
       strftime(p.policy_end_date, '%d/%m/%Y') AS policy_end_date, p.policy_type,
       i.insured_name, i.insured_gender, i.insured_age, i.insured_address, i.insured_city, i.insured_state,
       i.insured_postal_code, i.insured_country, i.insurance_company,
       a.agent_name, a.agent_email, a.agent_phone,
       r.premium_amount, r.deductible_amount, r.coverage_limit,
       strftime(c.claim_date, '%d/%m/%Y') AS claim_date, c.claim_amount, c.claim_description, c.claim_status,
       y.payment_status, strftime({pay}, '%d/%m/%Y') AS payment_date, y.payment_amount, y.payment_method
FROM policies p
JOIN agents a ON p.agent_id = a.id
JOIN claims c ON c.policy_id = p.id
JOIN insured i ON p.insured_id = i.id
JOIN premium r ON r.policy_id = p.id
JOIN payments y ON y.policy_id = p.id
WHERE p.policy_end_date > DATE '2023-07-01'
"""
POLICY_REPORT_SQL = _REPORT_SELECT.format(pay="y.payment_date")
POLICY_REPORT_AS_PUBLISHED_SQL = _REPORT_SELECT.format(pay="c.claim_date")

END_DATE_FILTER_SQL = "SELECT * FROM policies WHERE policy_end_date > DATE '2023-07-01'"

POLICY_CHILD_COUNTS_SQL = """
WITH c AS (SELECT policy_id, count(*) AS n FROM claims GROUP BY policy_id),
r AS (SELECT policy_id, count(*) AS n FROM premium GROUP BY policy_id),
y AS (SELECT policy_id, count(*) AS n FROM payments GROUP BY policy_id)
SELECT p.id, p.policy_number, coalesce(c.n, 0) AS claims, coalesce(r.n, 0) AS premiums,
       coalesce(y.n, 0) AS payments, coalesce(c.n, 0) * coalesce(r.n, 0) * coalesce(y.n, 0) AS report_rows
FROM policies p LEFT JOIN c ON c.policy_id = p.id LEFT JOIN r ON r.policy_id = p.id
LEFT JOIN y ON y.policy_id = p.id
"""

POLICIES_MISSING_CHILDREN_SQL = """
SELECT * FROM (
  SELECT p.id, p.policy_number,
    NOT EXISTS (SELECT 1 FROM agents a WHERE a.id = p.agent_id) AS no_agent,
    NOT EXISTS (SELECT 1 FROM insured i WHERE i.id = p.insured_id) AS no_insured,
    NOT EXISTS (SELECT 1 FROM claims c WHERE c.policy_id = p.id) AS no_claim,
    NOT EXISTS (SELECT 1 FROM premium r WHERE r.policy_id = p.id) AS no_premium,
    NOT EXISTS (SELECT 1 FROM payments y WHERE y.policy_id = p.id) AS no_payment
  FROM policies p)
WHERE no_agent OR no_insured OR no_claim OR no_premium OR no_payment
"""

POLICY_DETAIL_SQL = """
SELECT p.id, p.policy_number, p.policy_start_date, p.policy_end_date, p.policy_type,
       i.insured_name, i.insurance_company, a.agent_name, a.agent_email
FROM policies p LEFT JOIN insured i ON i.id = p.insured_id LEFT JOIN agents a ON a.id = p.agent_id
"""

INSURED_POLICY_COUNTS_SQL = """
SELECT i.id, i.insured_name, (SELECT count(*) FROM policies p WHERE p.insured_id = i.id) AS policies
FROM insured i
"""

AGENT_POLICY_COUNTS_SQL = """
SELECT a.id, a.agent_email,
       (SELECT count(*) FROM policies p WHERE p.agent_id = a.id) AS policies,
       (SELECT count(*) FROM policies p WHERE p.agent_id = a.id AND p.policy_end_date > DATE '2023-07-01') AS active
FROM agents a
"""

CLAIMS_IN_PERIOD_SQL = """
SELECT c.*, p.policy_number FROM claims c LEFT JOIN policies p ON p.id = c.policy_id
WHERE c.claim_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""

PAYMENTS_IN_PERIOD_SQL = """
SELECT y.*, p.policy_number FROM payments y LEFT JOIN policies p ON p.id = y.policy_id
WHERE y.payment_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""

POLICY_LOOKUP_SQL = """
SELECT p.id, p.policy_number, p.policy_end_date, p.policy_type, i.insured_name, a.agent_email
FROM policies p LEFT JOIN insured i ON i.id = p.insured_id LEFT JOIN agents a ON a.id = p.agent_id
WHERE p.policy_number IN ('1000000111', '1000000191', '1000000294', '1000000469')
"""

_REQUIRED = {
    "insured": ("id", "created_at", "updated_at"),
    "agents": ("id", "agent_email", "created_at", "updated_at"),
    "policies": ("id", "policy_number", "policy_start_date", "policy_end_date", "policy_type",
                 "insured_id", "agent_id", "created_at", "updated_at"),
    "payments": ("id", "policy_id", "payment_date", "created_at", "updated_at"),
    "claims": ("id", "policy_id", "claim_date", "created_at", "updated_at"),
    "premium": ("id", "policy_id", "created_at", "updated_at"),
}
_KEYS = {"insured": "insured_name", "agents": "agent_email", "policies": "policy_number"}
_FKS = (("policies", "insured_id", "insured"), ("policies", "agent_id", "agents"),
        ("payments", "policy_id", "policies"), ("claims", "policy_id", "policies"),
        ("premium", "policy_id", "policies"))

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in _REQUIRED.items() for c in cols
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS rows "
    f"FROM {t} GROUP BY {c} HAVING count(*) >= 2"
    for t in _REQUIRED for c in ("id",) + ((_KEYS[t],) if t in _KEYS else ())
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id, {c} AS missing_value FROM {t} x "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.id = x.{c})"
    for t, c, p in _FKS
)

INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'not_null' AS \"check\", count(*) FILTER (WHERE "
     + " OR ".join(f"{c} IS NULL" for c in cols) + f") AS violations FROM {t}"
     for t, cols in _REQUIRED.items()]
    + [f"SELECT '{t}', '{chk}', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY {c} "
       f"HAVING count(*) >= 2)"
       for t in _REQUIRED for chk, c in (("unique_id", "id"),) + ((("unique_key", _KEYS[t]),) if t in _KEYS else ())]
    + [f"SELECT '{t}', 'foreign_key', count(*) FROM {t} x WHERE "
       + " OR ".join(f"({c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.id = x.{c}))"
                     for tt, c, p in _FKS if tt == t)
       for t in ("policies", "payments", "claims", "premium")]
)

CHANGED_COLUMNS_SQL = f"""
WITH {CLEAN_CTE},{_CONFLICTS},
inc AS (SELECT DISTINCT insured_name, {_INSURED_VALS} FROM kept WHERE file_name = {_FIRST_FILE})
SELECT s.id, s.insured_name,
       list_filter([{", ".join(f"CASE WHEN s.{c.strip()} IS DISTINCT FROM n.{c.strip()} THEN '{c.strip()}' END"
                                for c in _INSURED_VALS.split(","))}], lambda x: x IS NOT NULL) AS changed_columns
FROM insured s JOIN inc n ON n.insured_name IS NOT DISTINCT FROM s.insured_name
"""

CSV_SCAN_SQL = f"SELECT file_name, {', '.join(FEED_COLUMNS)} FROM policy_feed"

DELIMITED_EXPORT_SQL = "SELECT * FROM insured"

TRUNCATE_AND_RELOAD_SQL = "SELECT * FROM agents WHERE starts_with(agent_phone, '555-')"

POLICY_REPORT_EXPORT_SQL = "SELECT " + ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}" for c in FEED_COLUMNS) + f" FROM ({POLICY_REPORT_SQL})"

STREAMING_FEED_VALIDATION_SQL = FEED_REJECTS_SQL
STREAMING_DELIVERY_QUALITY_SQL = DELIVERY_QUALITY_SQL

BY_QUERY: dict[str, str] = {
    "clean_feed": CLEAN_FEED_SQL,
    "feed_rejects": FEED_REJECTS_SQL,
    "duplicate_feed_rows": DUPLICATE_FEED_ROWS_SQL,
    "conflicting_match_keys": CONFLICTING_MATCH_KEYS_SQL,
    "key_variants": KEY_VARIANTS_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "delivery_quality": DELIVERY_QUALITY_SQL,
    "policy_delivery_history": POLICY_DELIVERY_HISTORY_SQL,
    "latest_feed_version": LATEST_FEED_VERSION_SQL,
    "stable_ids": STABLE_IDS_SQL,
    "detect_date_columns": DETECT_DATE_COLUMNS_SQL,
    "resolve_foreign_keys": RESOLVE_FOREIGN_KEYS_SQL,
    "reconcile_policies": RECONCILE_POLICIES_SQL,
    "policies_absent_from_feed": POLICIES_ABSENT_FROM_FEED_SQL,
    "ignored_child_amendments": IGNORED_CHILD_AMENDMENTS_SQL,
    "policy_report": POLICY_REPORT_SQL,
    "policy_report_as_published": POLICY_REPORT_AS_PUBLISHED_SQL,
    "end_date_filter": END_DATE_FILTER_SQL,
    "policy_child_counts": POLICY_CHILD_COUNTS_SQL,
    "policies_missing_children": POLICIES_MISSING_CHILDREN_SQL,
    "policy_detail": POLICY_DETAIL_SQL,
    "insured_policy_counts": INSURED_POLICY_COUNTS_SQL,
    "agent_policy_counts": AGENT_POLICY_COUNTS_SQL,
    "claims_in_period": CLAIMS_IN_PERIOD_SQL,
    "payments_in_period": PAYMENTS_IN_PERIOD_SQL,
    "policy_lookup": POLICY_LOOKUP_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "integrity_report": INTEGRITY_REPORT_SQL,
    "changed_columns": CHANGED_COLUMNS_SQL,
    "delimited_export": DELIMITED_EXPORT_SQL,
    "truncate_and_reload": TRUNCATE_AND_RELOAD_SQL,
    "policy_report_export": POLICY_REPORT_EXPORT_SQL,
}

BY_QUERY["create_tables_if_absent"] = """
SELECT 'insured' AS table_name, (SELECT count(*) FROM insured) AS row_count, false AS created
UNION ALL SELECT 'agents', (SELECT count(*) FROM agents), false
UNION ALL SELECT 'policies', 0, true
UNION ALL SELECT 'payments', 0, true
UNION ALL SELECT 'claims', 0, true
UNION ALL SELECT 'premium', 0, true
"""

# ---------------------------------------------------------------------------
# One delivery (the first by arrival, ties by file name) applied to the stored
# tables, audit time = its arrival as UTC wall clock.

_RUN = """
run AS (SELECT file_name, CAST(timezone('UTC', arrived) AS TIMESTAMP) AS ts
        FROM (SELECT file_name, max(received_at) AS arrived FROM policy_feed GROUP BY file_name
              ORDER BY arrived, file_name LIMIT 1)),
dk AS (SELECT * FROM kept WHERE file_name = (SELECT file_name FROM run))"""


def _upsert_sql(table: str, entity: str, key: str, cols: tuple[str, ...], incoming: str) -> str:
    """CTEs `{table}_next` (every row of the next table) and `{table}_ev` (insert and update events)."""
    differs = " OR ".join(f"s.{c} IS DISTINCT FROM n.{c}" for c in cols)
    changed = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in cols)
    take = ", ".join(f"CASE WHEN n.m IS NULL THEN s.{c} ELSE n.{c} END AS {c}" for c in cols)
    new_id = _uuid_sql(repr(entity), f"n.{key}")
    return f"""
{table}_inc AS (SELECT DISTINCT {incoming}, 1 AS m FROM dk),
{table}_old AS (
  SELECT s.id, s.{key}, {take}, s.created_at,
         CASE WHEN n.m IS NOT NULL AND ({differs}) THEN (SELECT ts FROM run) ELSE s.updated_at END AS updated_at,
         CASE WHEN n.m IS NOT NULL AND ({differs}) THEN 'update' END AS action,
         list_filter([{changed}], lambda x: x IS NOT NULL) AS changed
  FROM {table} s LEFT JOIN {table}_inc n ON n.{key} IS NOT DISTINCT FROM s.{key}),
{table}_new AS (
  SELECT {new_id} AS id, n.{key}, {", ".join(f"n.{c}" for c in cols)},
         (SELECT ts FROM run) AS created_at, (SELECT ts FROM run) AS updated_at
  FROM {table}_inc n WHERE NOT EXISTS (SELECT 1 FROM {table} s WHERE s.{key} IS NOT DISTINCT FROM n.{key})),
{table}_ev AS (
  SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, 'insert' AS action, 0 AS changed_count
  FROM {table}_new
  UNION ALL
  SELECT '{table}', CAST({key} AS VARCHAR), 'update', len(changed) FROM {table}_old WHERE action = 'update')"""


_INSURED_COLS = tuple(c.strip() for c in _INSURED_VALS.split(","))
_RESOLVED = """
dkr AS (SELECT *,
  coalesce((SELECT min(id) FROM insured i WHERE i.insured_name IS NOT DISTINCT FROM dk.insured_name),
           {ins}) AS insured_id,
  coalesce((SELECT min(id) FROM agents a WHERE a.agent_email = dk.agent_email), {ag}) AS agent_id,
  coalesce((SELECT min(id) FROM policies p WHERE p.policy_number = dk.policy_number), {pol}) AS policy_id
  FROM dk)""".format(ins=_uuid_sql("'insured'", "dk.insured_name"), ag=_uuid_sql("'agent'", "dk.agent_email"),
                     pol=_uuid_sql("'policy'", "dk.policy_number"))

_POLICY_UPSERT = _upsert_sql(
    "policies", "policy", "policy_number",
    ("policy_start_date", "policy_end_date", "policy_type", "insured_id", "agent_id"),
    "policy_number, policy_start_date, policy_end_date, policy_type, insured_id, agent_id",
).replace("FROM dk)", "FROM dkr)", 1)


def _child_sql(table: str) -> str:
    cols = _CHILD_PAYLOAD[table]
    payload = ", ".join(cols)
    new_id = _uuid_sql(repr(table), "file_name", "policy_id", *cols, "copy_no")
    return f"""
{table}_new AS (
  SELECT {new_id} AS id, policy_id, {payload}, (SELECT ts FROM run) AS created_at,
         (SELECT ts FROM run) AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name, policy_id, {payload}) AS copy_no FROM dkr
        WHERE policy_id NOT IN (SELECT policy_id FROM {table} WHERE policy_id IS NOT NULL)))"""


_LOAD_CTES = (
    f"WITH {CLEAN_CTE},{_CONFLICTS},{_RUN},"
    + _upsert_sql("insured", "insured", "insured_name", _INSURED_COLS, "insured_name, " + _INSURED_VALS) + ","
    + _upsert_sql("agents", "agent", "agent_email", ("agent_name", "agent_phone"),
                  "agent_email, agent_name, agent_phone") + ","
    + _RESOLVED + "," + _POLICY_UPSERT + ","
    + ",".join(_child_sql(t) for t in ("payments", "claims", "premium"))
)


def _next(table: str, cols: tuple[str, ...], key: str) -> str:
    names = ", ".join(("id", key) + cols + ("created_at", "updated_at"))
    return f"SELECT {names} FROM {table}_old UNION ALL SELECT {names} FROM {table}_new"


def _next_child(table: str) -> str:
    return f"SELECT * FROM {table} UNION ALL SELECT * FROM {table}_new"


LOAD_INSURED_SQL = f"{_LOAD_CTES}\nSELECT id, insured_name, {_INSURED_VALS}, created_at, updated_at FROM (" \
    + _next("insured", _INSURED_COLS, "insured_name") + ")"
LOAD_AGENTS_SQL = f"{_LOAD_CTES}\nSELECT id, agent_name, agent_email, agent_phone, created_at, updated_at FROM (" \
    + _next("agents", ("agent_name", "agent_phone"), "agent_email") + ")"
LOAD_POLICY_SQL = (
    f"{_LOAD_CTES}\nSELECT id, policy_number, policy_start_date, policy_end_date, policy_type, insured_id, "
    f"agent_id, created_at, updated_at FROM ("
    + _next("policies", ("policy_start_date", "policy_end_date", "policy_type", "insured_id", "agent_id"),
            "policy_number") + ")")
LOAD_PAYMENTS_SQL = f"{_LOAD_CTES}\n" + _next_child("payments")
LOAD_CLAIMS_SQL = f"{_LOAD_CTES}\n" + _next_child("claims")
LOAD_PREMIUM_SQL = f"{_LOAD_CTES}\n" + _next_child("premium")

CHANGE_SET_SQL = (f"{_LOAD_CTES}\nSELECT table_name, key_value, action, CAST(changed_count AS INTEGER) "
                  "AS changed_count FROM (SELECT * FROM insured_ev UNION ALL SELECT * FROM agents_ev "
                  "UNION ALL SELECT * FROM policies_ev)")

DAILY_LOAD_SQL = f"""{_LOAD_CTES}
SELECT 'insured' AS table_name, (SELECT count(*) FROM insured_new) AS inserted,
       (SELECT count(*) FROM insured_old WHERE action = 'update') AS updated
UNION ALL SELECT 'agents', (SELECT count(*) FROM agents_new), (SELECT count(*) FROM agents_old WHERE action = 'update')
UNION ALL SELECT 'policies', (SELECT count(*) FROM policies_new),
                 (SELECT count(*) FROM policies_old WHERE action = 'update')
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments_new), 0
UNION ALL SELECT 'claims', (SELECT count(*) FROM claims_new), 0
UNION ALL SELECT 'premium', (SELECT count(*) FROM premium_new), 0
UNION ALL SELECT 'quarantine',
  (SELECT count(*) FROM policy_feed WHERE file_name = (SELECT file_name FROM run)) - (SELECT count(*) FROM dk), 0
"""

# The same delivery loaded into six empty tables.
FIRST_LOAD_SQL = f"""
WITH {CLEAN_CTE},{_CONFLICTS},{_RUN}
SELECT 'insured' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT insured_name FROM dk)) AS inserted,
       0 AS updated
UNION ALL SELECT 'agents', (SELECT count(DISTINCT agent_email) FROM dk), 0
UNION ALL SELECT 'policies', (SELECT count(DISTINCT policy_number) FROM dk), 0
UNION ALL SELECT 'payments', (SELECT count(*) FROM dk), 0
UNION ALL SELECT 'claims', (SELECT count(*) FROM dk), 0
UNION ALL SELECT 'premium', (SELECT count(*) FROM dk), 0
UNION ALL SELECT 'quarantine',
  (SELECT count(*) FROM policy_feed WHERE file_name = (SELECT file_name FROM run)) - (SELECT count(*) FROM dk), 0
"""

BY_QUERY.update({
    "load_insured": LOAD_INSURED_SQL,
    "load_agents": LOAD_AGENTS_SQL,
    "load_policy": LOAD_POLICY_SQL,
    "load_payments": LOAD_PAYMENTS_SQL,
    "load_claims": LOAD_CLAIMS_SQL,
    "load_premium": LOAD_PREMIUM_SQL,
    "change_set": CHANGE_SET_SQL,
    "daily_load": DAILY_LOAD_SQL,
    "first_load": FIRST_LOAD_SQL,
})
