"""Questions asked of the raw feed, alone or against the stored tables.

All of them start from one validation pass over the feed and then aggregate
by delivery or by match key.  Counting distinct versions is done as two
aggregations (distinct rows, then rows per key), each combined map-side, so a
key carried by a large share of the feed does not pile up in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policyflow.functions.cleaning import (
    US_DATE_PATTERN, null_tokens_to_null, strip_chars, utc_wall_clock, variant_key,
)
from policyflow.functions.ids import stable_uuid
from policyflow.operators import quarantine
from policyflow.operators.validate import FAILURES, clean_feed as _clean, rejects_of, valid_rows, validate_feed
from policyflow.plans.apply import min_id_by
from policyflow.plans.loads import first_delivery
from policyflow.session import new_work_dir, work_root
from policyflow.sources.tables import read_feed, read_table, read_tables
from policyflow.specs import CHILDREN, CONFLICT_COLUMNS, FEED_COLUMNS, INSURED

VERSION_COLUMNS = (
    "policy_start_date", "policy_end_date", "policy_type", "insured_name", *INSURED.compared,
    "agent_name", "agent_email", "agent_phone",
)


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned feed rows that pass validation."""
    return _clean(read_feed(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected feed rows with every failing column and reason, written as a quarantine table."""
    path = quarantine_dir or f"{new_work_dir(spark, 'quarantine')}/feed_rejects"
    rejects_of(validate_feed(read_feed(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines repeated exactly within their delivery, with their number of copies."""
    return quarantine.duplicate_feed_rows(read_feed(spark, data_dir))


def conflicting_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys carrying two or more versions within one delivery."""
    return quarantine.conflicting_match_keys(_clean(read_feed(spark, data_dir)))


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured names and agent emails that collide once case, spacing and apostrophes are ignored."""
    feed = read_feed(spark, data_dir)
    parts = []
    for entity, col in (("insured", "insured_name"), ("agent", "agent_email")):
        raw = null_tokens_to_null(F.col(col))
        per_spelling = (feed.select(raw.alias("raw")).filter(F.col("raw").isNotNull())
                        .groupBy("raw").agg(F.count(F.lit(1)).alias("n")))
        parts.append(
            per_spelling.groupBy(variant_key(F.col("raw")).alias("variant_key"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
            .filter(F.col("spellings") >= 2)
            .select(F.lit(entity).alias("entity"), "variant_key", "spellings", "rows"))
    return reduce(DataFrame.unionByName, parts)


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery: file_name, business day from its name, arrival (latest received_at)."""
    return feed.groupBy("file_name").agg(F.max("received_at").alias("received_at")).withColumn(
        "business_day", F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that arrived after a delivery for a later business day."""
    d = deliveries(read_feed(spark, data_dir)).withColumn("_day", F.unix_date("business_day"))
    # One row per delivery file, so a single ordered window over the calendar is small.
    later = Window.orderBy("_day").rangeBetween(1, Window.unboundedFollowing)
    return (d.withColumn("_first_later", F.min("received_at").over(later))
            .filter(F.col("received_at") > F.col("_first_later"))
            .select("file_name", "business_day", "received_at",
                    F.datediff(F.to_date(utc_wall_clock(F.col("received_at"))), F.col("business_day")).cast("int").alias("days_late")))


def quality_by_delivery(feed: DataFrame) -> DataFrame:
    """Per delivery: lines, valid lines, rejects, exact repeats, conflicting keys, distinct policies."""
    validated = validate_feed(feed)
    lines = validated.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.size(FAILURES) == 0).alias("valid_rows"))
    repeats = (feed.groupBy("file_name", "received_at", *FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
               .groupBy("file_name").agg(F.sum(F.col("n") - 1).alias("repeat_rows")))
    clean = valid_rows(validated)
    conflicts = quarantine.conflicting_match_keys(clean).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("conflicting_keys"))
    policies = (clean.select("file_name", "policy_number").distinct().groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("distinct_policies")))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (lines.join(repeats, "file_name", "left").join(conflicts, "file_name", "left")
            .join(policies, "file_name", "left")
            .select("file_name", F.col("rows").cast("bigint").alias("rows"), z("valid_rows"),
                    (F.col("rows") - F.col("valid_rows")).cast("bigint").alias("rejected_rows"),
                    z("repeat_rows"), z("conflicting_keys"), z("distinct_policies")))


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per delivery file."""
    return quality_by_delivery(read_feed(spark, data_dir))


def policy_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy number: first and last delivery holding it, deliveries, rows and distinct versions."""
    clean = _clean(read_feed(spark, data_dir))
    per_version = clean.groupBy("policy_number", "file_name", "received_at", *VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    arrival = F.struct("received_at", "file_name")
    summary = per_version.groupBy("policy_number").agg(
        F.min_by("file_name", arrival).alias("first_file"),
        F.max_by("file_name", arrival).alias("last_file"),
        F.count_distinct("file_name").alias("deliveries"),
        F.sum("n").alias("rows"))
    versions = (per_version.select("policy_number", *VERSION_COLUMNS).distinct()
                .groupBy("policy_number").agg(F.count(F.lit(1)).alias("versions")))
    return summary.join(versions, "policy_number").select(
        "policy_number", "first_file", "last_file", F.col("deliveries").cast("bigint"),
        F.col("rows").cast("bigint"), F.col("versions").cast("bigint"))


def latest_feed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy's distinct versions in the latest delivery that holds it."""
    clean = _clean(read_feed(spark, data_dir))
    versions = clean.select("policy_number", "file_name", "received_at", *VERSION_COLUMNS).distinct()
    arrival = F.struct("received_at", "file_name")
    latest = Window.partitionBy("policy_number")
    return (versions.withColumn("_latest", F.max(arrival).over(latest))
            .filter(arrival == F.col("_latest"))
            .select("policy_number", "file_name", "received_at", *VERSION_COLUMNS))


def stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible id of every insured name, agent email and policy number in the feed."""
    clean = _clean(read_feed(spark, data_dir))
    parts = []
    for entity, (key, _) in CONFLICT_COLUMNS.items():
        keys = clean.select(F.col(key).alias("key_value")).distinct()
        parts.append(keys.select(F.lit(entity).alias("entity"), "key_value",
                                 stable_uuid(entity, F.col("key_value")).alias("id")))
    return reduce(DataFrame.unionByName, parts)


def date_columns(feed: DataFrame) -> DataFrame:
    """(column_name, is_date, bad_values): columns whose every value is shaped m/d/yyyy."""
    aggs = []
    for c in FEED_COLUMNS:
        ok = strip_chars(F.col(c)).rlike(US_DATE_PATTERN)
        aggs.append(F.count_if(~F.coalesce(ok, F.lit(False))).alias(f"bad_{c}"))
    counted = feed.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 ((F.col("_n") > 0) & (F.col(f"bad_{c}") == 0)).alias("is_date"),
                 F.col(f"bad_{c}").cast("bigint").alias("bad_values"))
        for c in FEED_COLUMNS])
    return counted.select(F.inline(pairs))


def detect_date_columns(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Feed columns in which every selected value looks like a month/day/year date."""
    feed = read_feed(spark, data_dir)
    if file_name is not None:
        feed = feed.filter(F.col("file_name") == file_name)
    return date_columns(feed)


def resolve_ids(clean: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Clean feed rows with the smallest stored ids of their person, agent and policy (NULL if none)."""
    rows = clean.select("file_name", "policy_number", "insured_name", "agent_email")
    for table, key, alias in (("insured", "insured_name", "insured_id"),
                              ("agents", "agent_email", "agent_id"),
                              ("policies", "policy_number", "policy_id")):
        ids = min_id_by(tables[table], key, alias).withColumnRenamed(key, "_rk")
        cond = rows[key].eqNullSafe(ids["_rk"]) if key == "insured_name" else rows[key] == ids["_rk"]
        rows = rows.join(ids, cond, "left").drop("_rk")
    return rows


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean feed row with the stored ids of its insured person, agent and policy."""
    return resolve_ids(_clean(read_feed(spark, data_dir)), read_tables(spark, data_dir))


def reconcile_policies(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Tag each policy number of a delivery or of the store as new, matched or absent."""
    feed = read_feed(spark, data_dir)
    if file_name is None:
        file_name = first_delivery(feed).file_name
    incoming = (_clean(feed.filter(F.col("file_name") == file_name)).groupBy("policy_number")
                .agg(F.count(F.lit(1)).alias("incoming_rows")))
    stored = (read_table(spark, data_dir, "policies").groupBy("policy_number")
              .agg(F.count(F.lit(1)).alias("stored_rows")).withColumnRenamed("policy_number", "_sn"))
    j = incoming.join(stored, incoming["policy_number"].eqNullSafe(stored["_sn"]), "full")
    return j.select(
        F.coalesce("policy_number", "_sn").alias("policy_number"),
        F.when(F.col("stored_rows").isNull(), F.lit("new"))
        .when(F.col("incoming_rows").isNull(), F.lit("absent")).otherwise(F.lit("matched")).alias("status"),
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("incoming_rows", F.lit(0)).cast("bigint").alias("incoming_rows"))


def policies_absent_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored policies whose number no valid feed row carries."""
    numbers = _clean(read_feed(spark, data_dir)).select(F.col("policy_number").alias("_n")).distinct()
    p = read_table(spark, data_dir, "policies")
    return p.join(numbers, p["policy_number"] == numbers["_n"], "left_anti")


def child_amendments(kept: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Kept feed rows whose child values differ from every stored row of a policy that has some."""
    pol = tables["policies"].select(F.col("id").alias("policy_id"), F.col("policy_number").alias("_pn"))
    pairs = kept.join(pol, kept["policy_number"] == pol["_pn"]).drop("_pn")
    parts = []
    for child in CHILDREN.values():
        stored = tables[child.table].select(F.col("policy_id").alias("_sp"), *[
            F.col(c).alias(f"_s_{c}") for c in child.payload])
        has_rows = stored.select("_sp").distinct()
        same = reduce(lambda a, b: a & b, [pairs[c].eqNullSafe(stored[f"_s_{c}"]) for c in child.payload])
        differs = (pairs.join(has_rows, pairs["policy_id"] == has_rows["_sp"], "left_semi")
                   .join(stored, (pairs["policy_id"] == stored["_sp"]) & same, "left_anti"))
        parts.append(differs.select("file_name", F.lit(child.table).alias("table_name"),
                                    "policy_id", "policy_number"))
    return reduce(DataFrame.unionByName, parts)


def ignored_child_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed payments, claims and premium terms the insert-only loads ignore because they differ."""
    work_root(spark)  # sets the checkpoint folder where there is none yet
    clean = _clean(read_feed(spark, data_dir)).checkpoint()
    kept = quarantine.kept_rows(clean, quarantine.conflicting_match_keys(clean).checkpoint())
    return child_amendments(kept, read_tables(spark, data_dir))


def normalized_text(c):
    """Lower case, outer white space removed, inner runs of white space made one space."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


# Lower-case letters with accents, and the letters they are compared as.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"


def without_accents(c):
    """Lower-case text with accents dropped, whether part of a letter or a mark after it."""
    return F.translate(F.regexp_replace(c, r"\p{M}", ""), ACCENTED, UNACCENTED)


def _fill_in(people: DataFrame, agree: list[str], missing: list[str]) -> DataFrame:
    """Where all `missing` attributes are null, take those of the people who agree in `agree`, if these are all alike."""
    stated = F.coalesce(*missing).isNotNull()
    values = F.struct(*missing)
    alike = (people.filter(stated).groupBy(*agree).agg(F.min(values).alias("_values"), F.max(values).alias("_high"))
             .filter(F.col("_values").eqNullSafe(F.col("_high"))).drop("_high"))
    filled = {c: F.when(stated, F.col(c)).otherwise(F.col("_values").getField(c)) for c in missing}
    return people.join(alike, agree, "left").withColumns(filled).drop("_values").checkpoint()


def person_groups(stored_insured: DataFrame, clean: DataFrame) -> DataFrame:
    """Group insured records (stored rows and feed versions) by the person they describe.

    Two records describe one person when their names agree once case, spacing,
    accents and apostrophes are ignored and their normalized address and gender
    agree; names alone are not enough, since different people share names.  A
    missing gender or address is taken from those who agree in the rest, if these
    leave no choice; otherwise such a record is a person apart.  Records without a
    name stay on their own.  One row per record: person_id (a
    name-based id of the person key), source, record_id, the record's name and
    address, and per person the number of records and of distinct spellings.
    """
    work_root(clean.sparkSession)  # sets the checkpoint folder where there is none yet
    cols = ["insured_name", "insured_gender", "insured_address"]
    stored = stored_insured.select(F.lit("insured").alias("source"), F.col("id").alias("record_id"), *cols)
    versions = clean.select("insured_name", *INSURED.compared).distinct()
    feed = versions.select(
        F.lit("feed").alias("source"),
        stable_uuid("feed_person", *[F.col(c) for c in ("insured_name", *INSURED.compared)]).alias("record_id"),
        *cols)
    records = stored.unionByName(feed).select(
        "*", without_accents(variant_key(F.col("insured_name"))).alias("_name"),
        F.nullif(without_accents(normalized_text(F.col("insured_address"))), F.lit("")).alias("_address"),
        F.nullif(normalized_text(F.col("insured_gender")), F.lit("")).alias("_gender")).checkpoint()
    people = records.filter("_name IS NOT NULL").select(
        F.col("_name").alias("name"), F.col("_address").alias("address"), F.col("_gender").alias("gender"),
        F.col("_address").alias("own_address"), F.col("_gender").alias("own_gender")).distinct().checkpoint()
    people = _fill_in(people, ["name", "address"], ["gender"])
    people = _fill_in(people, ["name", "gender"], ["address"])
    people = _fill_in(people, ["name"], ["address", "gender"])
    filled = people.filter("own_address IS NULL OR own_gender IS NULL")
    same = ((F.col("_name") == F.col("name")) & F.col("_address").eqNullSafe(F.col("own_address"))
            & F.col("_gender").eqNullSafe(F.col("own_gender")))
    records = records.join(filled, same, "left")
    person = F.when(F.col("_name").isNotNull(),
                    stable_uuid("person", F.col("_name"), F.coalesce("_address", "address"), F.coalesce("_gender", "gender"))
                    ).otherwise(stable_uuid("person-record", F.col("source"), F.col("record_id")))
    records = records.withColumn("person_id", person)
    sizes = records.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("insured_name").alias("spellings"))
    return records.join(sizes, "person_id").select(
        "person_id", "source", "record_id", "insured_name", "insured_address", "records",
        F.col("spellings").cast("bigint"))


def insured_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured records of the store and the feed grouped by the real person they describe."""
    return person_groups(read_table(spark, data_dir, "insured"), _clean(read_feed(spark, data_dir)))
