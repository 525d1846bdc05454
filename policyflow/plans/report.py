"""The policy report and the questions asked of the stored tables.

The report is a star join of policies with their agent, insured person,
claims, premium terms and payments.  The end-date filter is applied to the
policies scan, where Parquet statistics can skip row groups, before any join;
the joins are plain equi-joins that adaptive execution turns into broadcasts
when a side turns out small and splits when a key is skewed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.functions.cleaning import us_date_text
from policyflow.sources.tables import read_table, read_tables
from policyflow.specs import DEFAULT_CUTOFF, FEED_COLUMNS

REPORT_DATE_COLUMNS = ("policy_start_date", "policy_end_date", "claim_date", "payment_date")


def build_policy_report(tables: dict[str, DataFrame], cutoff: str = DEFAULT_CUTOFF,
                        as_published: bool = False) -> DataFrame:
    """27 feed columns per (policy, claim, premium, payment) of policies ending after `cutoff`.

    With `as_published` the payment_date column shows the claim date, as the
    original report did.
    """
    p = (tables["policies"].filter(F.col("policy_end_date") > F.lit(cutoff).cast("date"))
         .select(F.col("id").alias("_pid"), "policy_number", "policy_start_date", "policy_end_date",
                 "policy_type", "insured_id", "agent_id"))
    agents = tables["agents"].select(F.col("id").alias("_aid"), "agent_name", "agent_email", "agent_phone")
    insured = tables["insured"].select(F.col("id").alias("_iid"), *[
        c for c in tables["insured"].columns if c.startswith("insured_") or c == "insurance_company"])
    claims = tables["claims"].select(F.col("policy_id").alias("_cp"), "claim_date", "claim_amount",
                                     "claim_description", "claim_status")
    premium = tables["premium"].select(F.col("policy_id").alias("_rp"), "premium_amount",
                                       "deductible_amount", "coverage_limit")
    payments = tables["payments"].select(F.col("policy_id").alias("_yp"), "payment_status",
                                         "payment_date", "payment_amount", "payment_method")
    j = (p.join(agents, p["agent_id"] == agents["_aid"])
         .join(claims, p["_pid"] == claims["_cp"])
         .join(insured, p["insured_id"] == insured["_iid"])
         .join(premium, p["_pid"] == premium["_rp"])
         .join(payments, p["_pid"] == payments["_yp"]))
    out = []
    for c in FEED_COLUMNS:
        if c == "payment_date" and as_published:
            out.append(us_date_text(F.col("claim_date")).alias(c))
        elif c in REPORT_DATE_COLUMNS:
            out.append(us_date_text(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def policy_report(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Report of policies ending after `cutoff`, one flat row per claim, premium and payment."""
    return build_policy_report(read_tables(spark, data_dir), cutoff)


def policy_report_as_published(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The report as originally published: payment_date shows the claim date."""
    return build_policy_report(read_tables(spark, data_dir), cutoff, as_published=True)


def end_date_filter(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Stored policies ending strictly after `cutoff`, all columns as stored."""
    return read_table(spark, data_dir, "policies").filter(
        F.col("policy_end_date") > F.lit(cutoff).cast("date"))


def _count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def policy_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored policy: its claims, premium and payment rows and the report rows they yield."""
    t = read_tables(spark, data_dir)
    p = t["policies"].select("id", "policy_number")
    for name, alias in (("claims", "claims"), ("premium", "premiums"), ("payments", "payments")):
        counts = _count_by(t[name], "policy_id", alias)
        p = p.join(counts, p["id"] == counts["policy_id"], "left").drop("policy_id")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return p.select("id", "policy_number", z("claims").alias("claims"), z("premiums").alias("premiums"),
                    z("payments").alias("payments")).withColumn(
        "report_rows", F.col("claims") * F.col("premiums") * F.col("payments"))


def policies_missing_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored policies the report drops, with a flag per missing agent, person, claim, premium or payment."""
    t = read_tables(spark, data_dir)
    p = t["policies"].select("id", "policy_number", "agent_id", "insured_id")

    def present(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col).alias(f"_{flag}")).filter(F.col(f"_{flag}").isNotNull()).distinct()

    checks = (
        ("no_agent", "agent_id", present(t["agents"], "id", "no_agent")),
        ("no_insured", "insured_id", present(t["insured"], "id", "no_insured")),
        ("no_claim", "id", present(t["claims"], "policy_id", "no_claim")),
        ("no_premium", "id", present(t["premium"], "policy_id", "no_premium")),
        ("no_payment", "id", present(t["payments"], "policy_id", "no_payment")),
    )
    for flag, col, keys in checks:
        p = p.join(keys, p[col] == keys[f"_{flag}"], "left").withColumn(
            flag, F.col(f"_{flag}").isNull()).drop(f"_{flag}")
    flags = [c for c, _, _ in checks]
    return p.filter(" OR ".join(flags)).select("id", "policy_number", *flags)


def policy_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored policy with its insured person's name and company and its agent's name and email."""
    t = read_tables(spark, data_dir)
    ins = t["insured"].select(F.col("id").alias("_iid"), "insured_name", "insurance_company")
    ag = t["agents"].select(F.col("id").alias("_aid"), "agent_name", "agent_email")
    p = t["policies"]
    return (p.join(ins, p["insured_id"] == ins["_iid"], "left")
            .join(ag, p["agent_id"] == ag["_aid"], "left")
            .select("id", "policy_number", "policy_start_date", "policy_end_date", "policy_type",
                    "insured_name", "insurance_company", "agent_name", "agent_email"))


def insured_policy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored insured row, the number of stored policies that reference it."""
    t = read_tables(spark, data_dir)
    counts = _count_by(t["policies"], "insured_id", "policies")
    i = t["insured"].select("id", "insured_name")
    return i.join(counts, i["id"] == counts["insured_id"], "left").select(
        "id", "insured_name", F.coalesce(F.col("policies"), F.lit(0)).cast("bigint").alias("policies"))


def agent_policy_counts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per stored agent, its policies and those ending after `cutoff`."""
    t = read_tables(spark, data_dir)
    counts = t["policies"].filter(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_if(F.col("policy_end_date") > F.lit(cutoff).cast("date")).alias("active"))
    a = t["agents"].select("id", "agent_email")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return a.join(counts, a["id"] == counts["agent_id"], "left").select(
        "id", "agent_email", z("policies"), z("active"))


def _in_period(spark, data_dir, table, date_col, start, end) -> DataFrame:
    t = read_tables(spark, data_dir)
    rows = t[table].filter(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    pol = t["policies"].select(F.col("id").alias("_pid"), F.col("policy_number"))
    # Policy ids are promised unique, so the lookup never repeats a row.
    return rows.join(pol, rows["policy_id"] == pol["_pid"], "left").drop("_pid")


def claims_in_period(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                     end: str = "2023-12-31") -> DataFrame:
    """Stored claims dated from `start` to `end` (inclusive) with their policy number."""
    return _in_period(spark, data_dir, "claims", "claim_date", start, end)


def payments_in_period(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                       end: str = "2023-12-31") -> DataFrame:
    """Stored payments dated from `start` to `end` (inclusive) with their policy number."""
    return _in_period(spark, data_dir, "payments", "payment_date", start, end)


def policy_lookup(spark: SparkSession, data_dir: str,
                  numbers: tuple[str, ...] = ("1000000111", "01000000191", "1000000294.0", "1000000469",
                                             "1000000111", "PN-1000000294")) -> DataFrame:
    """Stored policies whose number is one of `numbers`, bound as query parameters.

    Each listed text is canonicalised like the feed (leading zeros and an
    all-zero fraction dropped); texts that are not whole numbers match nothing.
    The numbers reach the scan as a filter, so files and row groups without any
    of them are skipped.
    """
    whole = [re.fullmatch(r"0*([0-9]+)([.]0+)?", n or "") for n in numbers]
    wanted = {f"n{i}": n for i, n in enumerate(sorted({m[1] for m in whole if m}))} or {"n0": None}
    t = read_tables(spark, data_dir)
    query = f"""
        SELECT p.id, p.policy_number, p.policy_end_date, p.policy_type, i.insured_name, a.agent_email
        FROM {{policies}} p
        LEFT JOIN {{insured}} i ON i.id = p.insured_id
        LEFT JOIN {{agents}} a ON a.id = p.agent_id
        WHERE p.policy_number IN ({", ".join(f":{name}" for name in wanted)})
    """
    return spark.sql(query, args=wanted,
                     policies=t["policies"], insured=t["insured"], agents=t["agents"])


def _amount_by_policy(tables: dict[str, DataFrame], table: str, column: str, alias: str) -> DataFrame:
    return tables[table].groupBy(F.col("policy_id").alias("id")).agg(F.sum(column).alias(alias))


def build_claims_to_premium(tables: dict[str, DataFrame]) -> DataFrame:
    """Claimed amounts against premiums per insurance company and policy type.

    Claims and premiums are totalled per policy before they meet, so a policy with
    several of both counts each row once.
    """
    company = tables["insured"].select(F.col("id").alias("insured_id"), "insurance_company")
    rows = (tables["policies"].select("id", "insured_id", "policy_type")
            .join(_amount_by_policy(tables, "premium", "premium_amount", "premium"), "id", "left")
            .join(_amount_by_policy(tables, "claims", "claim_amount", "claims"), "id", "left")
            .join(company, "insured_id", "left"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    found = rows.groupBy("insurance_company", "policy_type").agg(
        F.count(F.lit(1)).alias("policies"), total("premium").alias("premium_total"), total("claims").alias("claims_total"))
    ratio = F.col("claims_total").cast("double") / F.col("premium_total").cast("double")
    return found.withColumn("ratio", F.when(F.col("premium_total") != 0, ratio))


def claims_to_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss ratio of the stored policies per insurance company and policy type."""
    return build_claims_to_premium(read_tables(spark, data_dir))


def build_earned_premium(tables: dict[str, DataFrame]) -> DataFrame:
    """Premium earned and policies in force per calendar month and policy type.

    Each day of a term earns an equal share.  A term ends before its end date, but
    has one day at least.  Policies without both dates are left out.
    """
    start, end = F.col("policy_start_date"), F.col("_end")
    terms = (tables["policies"].filter("policy_start_date IS NOT NULL AND policy_end_date IS NOT NULL")
             .select("id", "policy_type", "policy_start_date",
                     F.greatest("policy_end_date", F.date_add("policy_start_date", 1)).alias("_end"))
             .join(_amount_by_policy(tables, "premium", "premium_amount", "premium"), "id", "left"))
    months = F.sequence(F.trunc(start, "month"), F.trunc(F.date_sub(end, 1), "month"), F.expr("INTERVAL 1 MONTH"))
    days = F.datediff(F.least(end, F.add_months("month", 1)), F.greatest(start, F.col("month")))
    share = F.coalesce(F.col("premium"), F.lit(0)).cast("double") * days / F.datediff(end, start)
    return (terms.withColumn("month", F.explode(months)).groupBy("month", "policy_type")
            .agg(F.count(F.lit(1)).alias("policies"), F.sum(share).alias("earned")))


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium that the stored policies earn in each month of their terms."""
    return build_earned_premium(read_tables(spark, data_dir))
