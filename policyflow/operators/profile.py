"""Profiles, sketches and samples of the feed and the stored amounts.

* column profile: exact counts plus a HyperLogLog++ distinct estimate per
  (delivery, column), all partial-aggregated map-side;
* heavy hitters: exact row counts per agent email (map-side combined, so the
  busiest address costs one partial count per task), then the top k;
* quantiles: Greenwald-Khanna sketches (`percentile_approx`) per group;
* review sample: a hash of the row, the seed and the copy number decides each
  row, so the sample does not depend on partitioning or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.sources.tables import read_feed, read_tables
from policyflow.specs import FEED_COLUMNS, NULL_TOKENS

# Relative standard deviation asked of HyperLogLog++; keeps the estimate well
# inside a 5 % error.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def column_profile(feed: DataFrame) -> DataFrame:
    """(file_name, column_name, rows, nulls, null_tokens, distinct_approx) for the 27 data columns.

    The feed is unpivoted to (file, column, value) first, so each group
    carries one small sketch instead of a wide buffer of 27.
    """
    cells = feed.select("file_name", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FEED_COLUMNS])))
    return cells.groupBy("file_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"),
        F.count_if(F.col("value").isin(*NULL_TOKENS)).cast("bigint").alias("null_tokens"),
        F.approx_count_distinct("value", DISTINCT_RSD).cast("bigint").alias("distinct_approx"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, null tokens and approximate distinct values per delivery and column."""
    return column_profile(read_feed(spark, data_dir))


def top_agents(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k agent emails with the most feed rows (ties broken by email)."""
    counts = (feed.filter(F.col("agent_email").isNotNull()).groupBy("agent_email")
              .agg(F.count(F.lit(1)).alias("rows_approx")))
    return counts.orderBy(F.desc("rows_approx"), "agent_email").limit(k)


def heavy_hitter_agents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top agents by feed rows, showing how skewed the busiest agent addresses are."""
    return top_agents(read_feed(spark, data_dir), k)


def amount_quantile_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Approximate quartiles and 99th percentile of premium and claim amounts per policy type."""
    pol = tables["policies"].select(F.col("id").alias("_pid"), "policy_type")
    parts = []
    for table, measure in (("premium", "premium_amount"), ("claims", "claim_amount")):
        rows = tables[table].select("policy_id", F.col(measure).alias("amount"))
        parts.append(rows.join(pol, rows["policy_id"] == pol["_pid"])
                     .select("policy_type", F.lit(measure).alias("measure"), "amount"))
    amounts = parts[0].unionByName(parts[1]).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return amounts.groupBy("policy_type", "measure").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "policy_type", "measure", F.col("n").cast("bigint"),
        *[F.col("q")[i].cast("decimal(18,2)").alias(name)
          for i, name in enumerate(("p25", "p50", "p75", "p99"))])


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of stored premium and claim amounts per policy type."""
    return amount_quantile_table(read_tables(spark, data_dir))


def sample_rows(feed: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability `fraction`, reproducibly.

    Identical rows are counted together and expanded with a copy number, so
    each copy gets its own decision without a window over the copies.
    """
    cols = feed.columns
    counted = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    copies = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return copies.filter(u < F.lit(fraction)).select(*cols)


def review_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible random sample of feed rows for manual review."""
    return sample_rows(read_feed(spark, data_dir), fraction, seed)
