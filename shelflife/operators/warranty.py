"""Warranty risk: time to failure, claim ratios, repair cost, launch batch quality.

Claims are tied to their current sale by exact sale_id. The current sales
come out of the latest-version aggregation already hash-partitioned by
sale_id, so the claim join shuffles only the claims. A claim is valid when
made on or after its sale; claims on sales outside the observation window
drop out with their sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START, month_index, month_start
from shelflife.functions.ratios import money, percentage, rounded_quotient
from shelflife.functions.rules import (NON_PHYSICAL, NOT_FREE, free_repair, launch_cohort, physical,
                                       valid_claim, valid_sale)
from shelflife.sources.tables import RetailTables

# Bands of days from sale to claim, as (label, first day, last day or None).
CLAIM_DAY_BANDS = (("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365),
                   ("366-730", 366, 730), ("731+", 731, None))


def _valid_claims(v: CurrentView) -> DataFrame:
    claims = v.claims_with_sales()
    return (claims.where(valid_claim(F.col("claim_date"), F.col("sale_date")))
            .withColumn("days", F.datediff("claim_date", "sale_date")))


def _claim_count() -> Column:
    """How many valid claims a sale of ``sales_with_claim_days`` has."""
    count = F.aggregate("claim_days", F.lit(0).cast("bigint"), lambda total, day: total + day["claims"])
    return F.coalesce(count, F.lit(0))


def time_to_failure(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                    non_physical=NON_PHYSICAL) -> DataFrame:
    """Mean days from sale to valid claim per physical category (2 places, exact)."""
    v = CurrentView(tables, cutoff, start)
    claims = _valid_claims(v).join(v.product_category("inner").select("product_id", "category_name"),
                                   "product_id")
    return (claims.where(physical(F.col("category_name"), non_physical))
            .groupBy("category_name")
            .agg(F.sum("days").alias("total_days"), F.count(F.lit(1)).alias("claims_used"))
            .select("category_name",
                    rounded_quotient(F.col("total_days"), F.col("claims_used"), 2).alias("avg_days_to_failure"),
                    "claims_used")
            .orderBy("avg_days_to_failure", "category_name"))


def store_claim_ratio(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                      start: dt.date = SALES_START) -> DataFrame:
    """Valid claims per 100 units sold per physical store, store ids merged.

    Store ids with equal name, city and country are one physical store. Sales
    are read once: each carries its own number of claims, so a sale with
    several claims never repeats its units.
    """
    v = CurrentView(tables, cutoff, start)
    per_id = v.sales_with_claim_days().groupBy("store_id").agg(F.sum("quantity").alias("units"), F.sum(_claim_count()).alias("claims"))
    per_store = (per_id.join(v.stores, "store_id").groupBy("store_name", "city", "country")
                 .agg(F.sum("units").alias("total_units_sold"), F.sum("claims").alias("total_claims")))
    return (per_store.select("store_name", "country", "total_units_sold", "total_claims",
                             percentage(F.col("total_claims"), F.col("total_units_sold"))
                             .alias("warranty_claim_ratio"))
            .orderBy(F.desc_nulls_first("warranty_claim_ratio"), "store_name", "country"))


def _free_physical_claims(v: CurrentView, non_physical, not_free) -> DataFrame:
    products = v.product_category("left").select("product_id", "product_name", "price", "category_name")
    return (_valid_claims(v).join(products, "product_id")
            .where(physical(F.col("category_name"), non_physical) & free_repair(F.col("repair_status"), not_free)))


def repair_cost_burden(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                       non_physical=NON_PHYSICAL, not_free=NOT_FREE) -> DataFrame:
    """Free repairs per product name on valid claims for physical goods, and their catalogue cost.

    Each free repair costs one unit price, whatever the quantity sold; a null
    status is not a free repair.
    """
    v = CurrentView(tables, cutoff, start)
    return (_free_physical_claims(v, non_physical, not_free)
            .groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("total_free_repairs"), money(F.sum("price")).alias("estimated_cost_burden"))
            .orderBy(F.desc_nulls_last("estimated_cost_burden"), "product_name"))


def warranty_cost_by_country(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                             non_physical=NON_PHYSICAL, not_free=NOT_FREE) -> DataFrame:
    """Free repairs and their catalogue cost per country, on valid claims for physical goods."""
    v = CurrentView(tables, cutoff, start)
    return (_free_physical_claims(v, non_physical, not_free).join(v.stores, "store_id")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("free_repairs"), money(F.sum("price")).alias("cost"))
            .orderBy(F.desc_nulls_last("cost"), "country"))


def launch_batch_quality(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                         early_days: int = 30, late_days: int = 90) -> DataFrame:
    """Claim ratio of sales in a product's first days against sales after three months.

    Each valid sale pairs with each of its valid claims, or stands alone, so
    a sale with two claims counts as two sales: the ratio is claims per
    paired row, as the cohort comparison has always been reported.
    """
    v = CurrentView(tables, cutoff, start)
    # The small catalogue goes to the sales, so that these move by sale_id only, to meet their claims.
    launches = F.broadcast(v.products.select("product_id", "product_name", "launch_date"))
    sales = (v.sales.join(launches, "product_id")
             .where(valid_sale(F.col("sale_date"), F.col("launch_date")))
             .withColumn("launch_cohort", launch_cohort(F.datediff("sale_date", "launch_date"),
                                                        early_days, late_days))
             .where(F.col("launch_cohort").isNotNull())
             .select("sale_id", "sale_date", "product_name", "launch_cohort"))
    claims = v.claims.select("claim_id", F.col("sale_id").alias("c_sale_id"), "claim_date")
    paired = sales.join(claims, (F.col("sale_id") == F.col("c_sale_id"))
                        & (F.col("claim_date") >= F.col("sale_date")), "left")
    return (paired.groupBy("product_name", "launch_cohort")
            .agg(F.count(F.lit(1)).alias("total_sales"), F.count("claim_id").alias("total_claims"))
            .select("product_name", "launch_cohort", "total_sales", "total_claims",
                    percentage(F.col("total_claims"), F.col("total_sales")).alias("claim_ratio"))
            .orderBy("product_name", "launch_cohort"))


def launch_batch_summary(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                         early_days: int = 30, late_days: int = 90) -> DataFrame:
    """Pooled claim ratio per launch cohort: a ratio of sums, not a mean of ratios."""
    rows = launch_batch_quality(tables, cutoff, start, early_days, late_days)
    return (rows.groupBy("launch_cohort")
            .agg(F.sum("total_sales").alias("total_sales_all_products"),
                 F.sum("total_claims").alias("total_claims_all_products"))
            .withColumn("overall_claim_ratio",
                        percentage(F.col("total_claims_all_products"), F.col("total_sales_all_products")))
            .orderBy("launch_cohort"))


def claim_rate_by_product(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                          start: dt.date = SALES_START) -> DataFrame:
    """Sales, units and valid claims per 100 units for every product id with sales."""
    v = CurrentView(tables, cutoff, start)
    sold = v.sales_with_claim_days().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("quantity").alias("units"), F.sum(_claim_count()).alias("valid_claims"))
    return (sold.join(v.products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "sales_count", "units", "valid_claims")
            .withColumn("claims_per_100_units", percentage(F.col("valid_claims"), F.col("units")))
            .orderBy("product_id"))


def claim_status_mix(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                     start: dt.date = SALES_START) -> DataFrame:
    """Share of each repair status within each category's claims (dates not checked)."""
    v = CurrentView(tables, cutoff, start)
    claims = v.claims_with_sales().join(v.product_category("inner").select("product_id", "category_name"),
                                        "product_id")
    counts = claims.groupBy("category_name", "repair_status").agg(F.count(F.lit(1)).alias("claim_count"))
    total = F.sum("claim_count").over(Window.partitionBy("category_name"))
    return (counts.withColumn("total", total)
            .select("category_name", "repair_status", "claim_count",
                    percentage(F.col("claim_count"), F.col("total")).alias("share_pct"))
            .orderBy("category_name", F.desc("claim_count"), "repair_status"))


def days_to_claim_histogram(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                            start: dt.date = SALES_START) -> DataFrame:
    """Valid claims per category and band of days from sale to claim."""
    v = CurrentView(tables, cutoff, start)
    band = None
    for label, low, high in CLAIM_DAY_BANDS:
        test = F.col("days") >= low if high is None else F.col("days").between(low, high)
        band = F.when(test, F.lit(label)) if band is None else band.when(test, F.lit(label))
    claims = _valid_claims(v).join(v.product_category("inner").select("product_id", "category_name"),
                                   "product_id")
    order = F.array_position(F.array(*[F.lit(b[0]) for b in CLAIM_DAY_BANDS]), F.col("band"))
    return (claims.groupBy("category_name", band.alias("band")).agg(F.count(F.lit(1)).alias("claim_count"))
            .orderBy("category_name", order))


def invalid_claims_by_store(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                            start: dt.date = SALES_START) -> DataFrame:
    """Per sale store id, claims and how many are dated before their sale."""
    v = CurrentView(tables, cutoff, start)
    return (v.claims_with_sales().groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 F.count_if(F.col("claim_date") < F.col("sale_date")).alias("invalid_claims"))
            .withColumn("pct_invalid", percentage(F.col("invalid_claims"), F.col("total_claims")))
            .orderBy(F.desc("pct_invalid"), "store_id"))


def claims_per_sale_distribution(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                                 start: dt.date = SALES_START) -> DataFrame:
    """How many current sales have zero, one, two or more claims (dates not checked)."""
    v = CurrentView(tables, cutoff, start)
    per_sale = v.claims.groupBy("sale_id").agg(F.count(F.lit(1)).alias("claims"))
    counted = v.sales.select("sale_id").join(per_sale, "sale_id", "left")
    return (counted.groupBy(F.coalesce(F.col("claims"), F.lit(0)).cast("int").alias("claims_per_sale"))
            .agg(F.count(F.lit(1)).alias("sale_count"))
            .orderBy("claims_per_sale"))


def store_claim_ratio_by_year(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                              start: dt.date = SALES_START) -> DataFrame:
    """Valid claims per 100 units sold, per physical store and year of the sale."""
    v = CurrentView(tables, cutoff, start)
    per_id = (v.sales_with_claim_days().where("sale_date IS NOT NULL").groupBy("store_id", F.year("sale_date").alias("sale_year"))
              .agg(F.sum("quantity").alias("units"), F.sum(_claim_count()).alias("claims")))
    return (per_id.join(v.physical_stores, "store_id")
            .groupBy("canonical_store_id", "store_name", "city", "country", "sale_year")
            .agg(F.sum("units").alias("total_units_sold"), F.sum("claims").alias("total_claims"))
            .withColumn("warranty_claim_ratio", percentage(F.col("total_claims"), F.col("total_units_sold")))
            .orderBy("canonical_store_id", "sale_year"))


def category_return_lag_trend(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                              non_physical=NON_PHYSICAL) -> DataFrame:
    """Median days from sale to valid claim per physical category and year of the sale.

    Recent years can look faster, as their later claims are still to come.
    """
    v = CurrentView(tables, cutoff, start)
    categories = v.product_category("inner").where(physical(F.col("category_name"), non_physical))
    return (_valid_claims(v).join(categories.select("product_id", "category_name"), "product_id")
            .groupBy("category_name", F.year("sale_date").alias("sale_year"))
            .agg(F.median("days").alias("median_days_to_claim"), F.count(F.lit(1)).alias("claims_used"))
            .orderBy("category_name", "sale_year"))


def claim_free_share(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                     horizons=(30, 90, 180, 365, 730, 1095), non_physical=NON_PHYSICAL) -> DataFrame:
    """Share of sales still without a claim after set numbers of days, per physical category and year of the sale.

    A Kaplan-Meier estimate: a sale counts only for as long as it has been
    watched, so recent sales don't look better than they are. Sales are counted
    per day of their first claim (or of the end of watching) before anything
    else, so the curves are computed from at most one entry per calendar day.
    """
    v = CurrentView(tables, cutoff, start)
    seen = F.filter("claim_days", lambda day: day["claim_date"] <= F.lit(cutoff))
    first_claim = F.array_min(F.transform(seen, lambda day: day["claim_date"]))
    watched = v.sales_with_claim_days().where("sale_date IS NOT NULL").select(
        "product_id", F.year("sale_date").alias("sale_year"), first_claim.isNotNull().cast("int").alias("claimed"),
        F.datediff(F.coalesce(first_claim, F.lit(cutoff)), "sale_date").alias("days"))
    per_product = watched.groupBy("product_id", "sale_year", "days").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("claimed").alias("claimed"))
    categories = v.product_category("inner").where(physical(F.col("category_name"), non_physical))
    per_day = (per_product.join(categories.select("product_id", "category_name"), "product_id")
               .groupBy("category_name", "sale_year", "days").agg(F.sum("sales").alias("sales"), F.sum("claimed").alias("claimed")))
    still = Window.partitionBy("category_name", "sale_year").orderBy(F.desc("days"))
    curves = (per_day.withColumn("at_risk", F.sum("sales").over(still)).groupBy("category_name", "sale_year")
              .agg(F.array_sort(F.collect_list(F.struct("days", "sales", "claimed", "at_risk"))).alias("curve"))
              .withColumn("horizon_days", F.explode(F.array(*map(F.lit, horizons)))))
    until = F.filter("curve", lambda d: d["days"] <= F.col("horizon_days"))
    beyond = F.filter("curve", lambda d: d["days"] >= F.col("horizon_days"))
    none = F.lit(0).cast("bigint")
    return (curves.select("category_name", "sale_year", "horizon_days",
                          F.aggregate(beyond, none, lambda n, d: n + d["sales"]).alias("sales_at_risk"),
                          F.aggregate(until, none, lambda n, d: n + d["claimed"]).alias("claimed_sales"),
                          F.aggregate(until, F.lit(100.0), lambda pct, d: pct * (1 - d["claimed"] / d["at_risk"])).alias("claim_free_pct"))
            .where("sales_at_risk > 0").orderBy("category_name", "sale_year", "horizon_days"))


def warranty_reserve(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                     non_physical=NON_PHYSICAL, not_free=NOT_FREE) -> DataFrame:
    """Cost of free repairs still to come on goods sold, per physical category and sale month, up to the last full month.

    What a sale costs at each age in months is learned from all sale months
    that have reached the age. A month's reserve adds up the ages that it has
    yet to reach, up to the oldest one seen.
    """
    month_end = cutoff.replace(day=1) - dt.timedelta(days=1)
    last_month, oldest = month_index(F.lit(month_end)), 12 * (month_end.year - start.year) + month_end.month - start.month
    v = CurrentView(tables, month_end, start)
    free = v.claims.where(free_repair(F.col("repair_status"), not_free) & (F.col("claim_date") <= F.lit(month_end)))
    # one entry for the sale itself, without an age, and one for each day with claims
    the_sale = F.array(F.struct(F.lit(None).cast("int").alias("age"), F.lit(1).cast("bigint").alias("sales"), F.lit(0).cast("bigint").alias("claims")))
    its_claims = F.transform("claim_days", lambda day: F.struct(
        (month_index(day["claim_date"]) - month_index(F.col("sale_date"))).alias("age"), F.lit(0).cast("bigint").alias("sales"), day["claims"].alias("claims")))
    per_product = (v.sales_with_claim_days(free).where("sale_date IS NOT NULL")
                   .select("product_id", month_start(F.col("sale_date")).alias("sale_month"),
                           F.inline(F.concat(the_sale, F.coalesce(its_claims, F.array()))))
                   .groupBy("product_id", "sale_month", "age").agg(F.sum("sales").alias("sales"), F.sum("claims").alias("claims")))
    categories = v.product_category("inner").where(physical(F.col("category_name"), non_physical))
    by_age = (per_product.join(categories.select("product_id", "category_name", "price"), "product_id")
              .groupBy("category_name", "sale_month", "age")
              .agg(F.sum("sales").alias("sales"), F.sum(F.col("claims") * F.coalesce("price", F.lit(0))).alias("cost")))
    months = (by_age.groupBy("category_name", "sale_month")
              .agg(F.sum("sales").alias("sales_count"), money(F.sum("cost")).alias("cost_to_date"))
              .withColumn("reached", last_month - month_index(F.col("sale_month"))))
    costs = by_age.where("age IS NOT NULL").groupBy("category_name", "age").agg(F.sum("cost").alias("cost"))
    rates = (costs.join(months.select("category_name", "reached", "sales_count"), "category_name").where("reached >= age")
             .groupBy("category_name", "age").agg((F.first("cost").cast("double") / F.sum("sales_count")).alias("rate")))
    to_come = (months.select("category_name", "sale_month", "reached").join(rates, "category_name")
               .where((F.col("age") > F.col("reached")) & (F.col("age") <= oldest))
               .groupBy("category_name", "sale_month").agg(F.sum("rate").alias("rate")))
    return (months.join(to_come, ["category_name", "sale_month"], "left")
            .select("category_name", "sale_month", "sales_count", "cost_to_date",
                    (F.col("sales_count") * F.coalesce("rate", F.lit(0.0))).alias("reserve"))
            .orderBy("category_name", "sale_month"))
