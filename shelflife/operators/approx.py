"""Approximate aggregates and exact-size stratified sampling.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) merge partial results per partition, so no group is ever held
whole by one task. Heavy hitters are counted exactly: a grouped count with
map-side combine costs one small shuffle and carries no error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START
from shelflife.functions.rules import valid_claim
from shelflife.sources.tables import RetailTables

# Relative standard error of the distinct-count sketch (1%, so 5% is five sigma).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_products_per_store(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                                       start: dt.date = SALES_START, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct products sold per store id as stored, with the exact sale count."""
    v = CurrentView(tables, cutoff, start)
    return (v.sales.groupBy("store_id")
            .agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("distinct_products_est"),
                 F.count(F.lit(1)).alias("sales_count"))
            .orderBy("store_id"))


def approx_days_to_claim_quantiles(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                                   start: dt.date = SALES_START,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days from sale to valid claim per category."""
    v = CurrentView(tables, cutoff, start)
    claims = (v.claims_with_sales().where(valid_claim(F.col("claim_date"), F.col("sale_date")))
              .join(v.product_category("inner").select("product_id", "category_name"), "product_id")
              .withColumn("days", F.datediff("claim_date", "sale_date")))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (claims.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("claims_used"), q.alias("q"))
            .select("category_name", "claims_used", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days"), F.col("q")[2].cast("int").alias("p99_days"))
            .orderBy("category_name"))


def heavy_hitter_products(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                          start: dt.date = SALES_START, share: float = 0.01) -> DataFrame:
    """Product ids carrying at least ``share`` of all sales rows with a product."""
    v = CurrentView(tables, cutoff, start)
    sold = v.sales.where(F.col("product_id").isNotNull())
    counts = sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = sold.agg(F.count(F.lit(1)).alias("total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("n") >= F.col("total") * F.lit(share))
            .select("product_id", F.col("n").cast("double").alias("est_sales"))
            .orderBy(F.desc("est_sales"), "product_id"))


def approx_store_revenue_quantiles(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                                   start: dt.date = SALES_START,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of store revenue within each country."""
    v = CurrentView(tables, cutoff, start)
    per_pair = v.sales.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"))
    per_store = (per_pair.join(v.products.select("product_id", "price"), "product_id")
                 .groupBy("store_id").agg(F.sum(F.col("units") * F.col("price")).alias("revenue"))
                 .join(v.stores.select("store_id", "country"), "store_id"))
    q = F.percentile_approx(F.col("revenue"), [0.25, 0.5, 0.75], accuracy)
    return (per_store.groupBy("country")
            .agg(F.count(F.lit(1)).alias("store_count"), q.alias("q"))
            .select("country", "store_count",
                    *[F.col("q")[i].cast("decimal(38,2)").alias(name)
                      for i, name in enumerate(["q1_revenue", "median_revenue", "q3_revenue"])])
            .orderBy("country"))


# Random keys are bucketed by their top bits to find each stratum's cut.
_SAMPLE_BUCKET_BITS = 20


def stratified_sample(df: DataFrame, strata: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ceil(n * fraction) rows per stratum, uniformly at random.

    Each row gets a pseudo-random 64-bit key hashed from (seed, row key), so
    the choice is reproducible and a recomputed partition after a lost
    executor picks the same rows. A stratum keeps its k smallest random keys.
    To find the cut without sorting a whole stratum in one task, keys are
    counted per (stratum, top-bits bucket); the cumulative counts fix the
    bucket holding the k-th key, and only rows up to that bucket, about the
    sample itself, are shuffled and ranked within their bucket. Strata should
    be few, like countries.
    """
    shift = 64 - _SAMPLE_BUCKET_BITS
    keyed = (df.withColumn("_rand", F.xxhash64(F.lit(seed), F.col(key)))
             .withColumn("_bucket", F.shiftright(F.col("_rand"), shift)))
    buckets = keyed.groupBy(strata, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    by_stratum = Window.partitionBy(strata)
    cum = by_stratum.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (buckets.withColumn("_n", F.sum("_c").over(by_stratum))
           .withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("bigint"))
           .withColumn("_upto", F.sum("_c").over(cum))
           .withColumn("_before", F.col("_upto") - F.col("_c"))
           .where((F.col("_before") < F.col("_k")) & (F.col("_upto") >= F.col("_k")))
           .select(strata, F.col("_bucket").alias("_cut_bucket"), (F.col("_k") - F.col("_before")).alias("_need")))
    # one row per stratum, so the broadcast is as small as the list of strata
    kept = (keyed.join(F.broadcast(cut.withColumnRenamed(strata, "_stratum")), F.col(strata).eqNullSafe(F.col("_stratum")))
            .where("_bucket <= _cut_bucket"))
    place = F.row_number().over(Window.partitionBy(strata, "_bucket").orderBy("_rand", key))
    return (kept.withColumn("_place", place).where("_bucket < _cut_bucket OR _place <= _need").select(df.columns))


def stratified_sales_sample(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                            fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A uniform random sample of exactly ceil(n * fraction) sales in each country."""
    v = CurrentView(tables, cutoff, start)
    sales = (v.sales.join(v.stores.select("store_id", "country"), "store_id")
             .select("sale_id", "sale_date", "store_id", "product_id", "quantity", "country"))
    return stratified_sample(sales, "country", "sale_id", fraction, seed)
