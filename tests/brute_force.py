"""A plain-Python model of loading deliveries one at a time.

It follows the load rules literally, one delivery after another, over small
lists of dicts, and serves as the reference the Spark loads are tested
against.  Input rows are already validated (typed) feed rows.
"""

from __future__ import annotations

import hashlib

INSURED_COLS = ("insured_gender", "insured_age", "insured_address", "insured_city", "insured_state",
                "insured_postal_code", "insured_country", "insurance_company")
AGENT_COLS = ("agent_name", "agent_phone")
POLICY_COLS = ("policy_start_date", "policy_end_date", "policy_type", "insured_id", "agent_id")
CHILD_COLS = {
    "payments": ("payment_status", "payment_date", "payment_amount", "payment_method"),
    "claims": ("claim_date", "claim_amount", "claim_description", "claim_status"),
    "premium": ("premium_amount", "deductible_amount", "coverage_limit"),
}
CONFLICT = {
    "insured_name": INSURED_COLS,
    "agent_email": AGENT_COLS,
    "policy_number": ("policy_start_date", "policy_end_date", "policy_type", "insured_name", "agent_email"),
}


def name_id(entity: str, key) -> str:
    part = "n" if key is None else "v" + str(key)
    h = hashlib.md5((entity + chr(31) + part).encode("utf-8")).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def _kept(rows):
    bad = set()
    for key, cols in CONFLICT.items():
        versions = {}
        for r in rows:
            versions.setdefault(r[key], set()).add(tuple(r[c] for c in cols))
        bad |= {(key, k) for k, v in versions.items() if len(v) > 1}
    return [r for r in rows if not any((k, r[k]) in bad for k in CONFLICT)]


def _upsert(table, incoming, key, cols, entity, ts, log):
    ins = upd = 0
    by_key = {}
    for r in incoming:
        by_key[r[key]] = r
    stored_keys = {r[key] for r in table}
    for row in table:
        if row[key] in by_key:
            new = by_key[row[key]]
            if any(row[c] != new[c] for c in cols):
                for c in cols:
                    row[c] = new[c]
                row["updated_at"] = ts
                upd += 1
    for k, new in by_key.items():
        if k not in stored_keys:
            table.append({"id": name_id(entity, k), key: k, **{c: new[c] for c in cols},
                          "created_at": ts, "updated_at": ts})
            ins += 1
    log.append((entity, ins, upd))


def _min_id(table, key, value):
    ids = [r["id"] for r in table if r[key] == value]
    return min(ids) if ids else None


def load_one(tables: dict[str, list[dict]], rows: list[dict], ts, raw_rows: int) -> dict[str, tuple[int, int]]:
    """Apply one delivery's clean rows to `tables` in place; returns (inserted, updated) per table.

    `raw_rows` is the delivery's line count, valid or not.
    """
    kept = _kept(rows)
    log = []
    _upsert(tables["insured"], [{k: r[k] for k in ("insured_name",) + INSURED_COLS} for r in kept],
            "insured_name", INSURED_COLS, "insured", ts, log)
    _upsert(tables["agents"], [{k: r[k] for k in ("agent_email",) + AGENT_COLS} for r in kept],
            "agent_email", AGENT_COLS, "agent", ts, log)
    pols = []
    for r in kept:
        pols.append({"policy_number": r["policy_number"], "policy_start_date": r["policy_start_date"],
                     "policy_end_date": r["policy_end_date"], "policy_type": r["policy_type"],
                     "insured_id": _min_id(tables["insured"], "insured_name", r["insured_name"]),
                     "agent_id": _min_id(tables["agents"], "agent_email", r["agent_email"])})
    _upsert(tables["policies"], pols, "policy_number", POLICY_COLS, "policy", ts, log)
    counts = {"insured": log[0][1:], "agents": log[1][1:], "policies": log[2][1:]}
    for child, cols in CHILD_COLS.items():
        had = {r["policy_id"] for r in tables[child]}
        n = 0
        for r in kept:
            pid = _min_id(tables["policies"], "policy_number", r["policy_number"])
            if pid not in had:
                tables[child].append({"id": None, "policy_id": pid, **{c: r[c] for c in cols},
                                      "created_at": ts, "updated_at": ts})
                n += 1
        counts[child] = (n, 0)
    counts["quarantine"] = (raw_rows - len(kept), 0)
    return counts
