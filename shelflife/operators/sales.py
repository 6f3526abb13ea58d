"""Sales performance: revenue, growth, seasonality, declining stores, premium share.

All analyses read the current sales (latest version per sale_id) inside the
observation window. Where the answer is grouped by product or store
attributes, sales are first summed per product (or store) and month, so the
dimension joins and the final shuffle see a few rows per product instead of
every sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView, in_window, latest_per_key
from shelflife.functions.dates import (DEFAULT_CUTOFF, SALES_START, before_year, day_of_year,
                                       days_in_year, month_start)
from shelflife.functions.ratios import (money, money_percentage, percentage, rounded_quotient,
                                        to_cents)
from shelflife.sources.tables import RetailTables


def _view(tables: RetailTables, cutoff: dt.date, start: dt.date) -> CurrentView:
    return CurrentView(tables, cutoff=cutoff, start=start)


def _units_by(sales: DataFrame, *keys) -> DataFrame:
    """Units and sale counts per key; a hash aggregate with map-side combine."""
    return sales.groupBy(*keys).agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("sales_count"))


def revenue_by_category(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                        start: dt.date = SALES_START) -> DataFrame:
    """Total revenue per category name over all current sales in the window.

    Revenue is quantity times the current catalogue price; sales whose
    product or category is unknown drop out; a null quantity or price adds
    nothing, and a category with nothing summed shows a null total.
    Names are grouped as stored, so names differing in case stay apart.
    """
    v = _view(tables, cutoff, start)
    per_product = v.sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (per_product.join(v.products, "product_id").join(v.category, "category_id")
            .groupBy("category_name")
            .agg(money(F.sum(F.col("units") * F.col("price"))).alias("total_revenue"))
            .orderBy(F.desc_nulls_first("total_revenue"), "category_name"))


def _annualised_growth(yearly: DataFrame, keys: list[str], cutoff: dt.date) -> DataFrame:
    """Average yearly growth per key from revenue per key and sale year.

    The cutoff year is partial, so its revenue is scaled to a full year and
    rounded to whole units. Growth compares each year with the latest earlier
    year present (gaps skipped), is rounded to 2 places, and is missing when
    the earlier revenue is zero. The mean of the rounded growths is shown
    rounded to 2 places; ``mean_growth`` keeps it unrounded for ranking.
    """
    part_days, year_days = day_of_year(cutoff), days_in_year(cutoff.year)
    cents = to_cents(F.col("revenue"))
    scaled_units = rounded_quotient(cents * F.lit(year_days), F.lit(part_days * 100), 0, 38)
    compared = F.when(F.col("sale_year") == cutoff.year, to_cents(scaled_units)).otherwise(cents)
    w = Window.partitionBy(*keys).orderBy("sale_year")
    growth = (yearly.where(F.col("sale_year").isNotNull())
              .withColumn("cents", compared)
              .withColumn("prev_cents", F.lag("cents").over(w))
              .withColumn("growth", rounded_quotient((F.col("cents") - F.col("prev_cents")) * F.lit(100),
                                                     F.col("prev_cents"), 2, 20))
              .where(F.col("growth").isNotNull()))
    hundredths = (F.col("growth") * F.lit(100)).cast("decimal(38,0)")
    return (growth.groupBy(*keys)
            .agg(F.sum(hundredths).alias("sum_h"), F.count(F.lit(1)).alias("n"))
            .select(*keys,
                    rounded_quotient(F.col("sum_h"), F.col("n") * F.lit(100), 2).alias("avg_yearly_growth_pct"),
                    (F.col("sum_h").cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)")).alias("mean_growth")))


def category_growth(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                    start: dt.date = SALES_START) -> DataFrame:
    """Average yearly revenue growth per category, partial cutoff year annualised, ranked."""
    v = _view(tables, cutoff, start)
    per_product = (v.sales.groupBy("product_id", F.year("sale_date").alias("sale_year"))
                   .agg(F.sum("quantity").alias("units")))
    yearly = (per_product.join(v.products, "product_id").join(v.category, "category_id")
              .groupBy("category_name", "sale_year")
              .agg(F.sum(F.col("units") * F.col("price")).alias("revenue")))
    growth = _annualised_growth(yearly, ["category_name"], cutoff)
    # One row per category: a global rank over a handful of rows.
    rank = F.rank().over(Window.orderBy(F.desc("mean_growth")))
    return (growth.select("category_name", "avg_yearly_growth_pct", rank.alias("growth_rank"))
            .orderBy("growth_rank", "category_name"))


def category_growth_by_country(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                               start: dt.date = SALES_START) -> DataFrame:
    """Average yearly revenue growth per country and category, ranked within the country."""
    v = _view(tables, cutoff, start)
    per_key = (v.sales.where(F.col("sale_date").isNotNull())
               .groupBy("store_id", "product_id", F.year("sale_date").alias("sale_year"))
               .agg(F.sum("quantity").alias("units")))
    yearly = (per_key.join(v.products, "product_id").join(v.category, "category_id")
              .join(v.stores, "store_id")
              .groupBy("country", "category_name", "sale_year")
              .agg(F.sum(F.col("units") * F.col("price")).alias("revenue")))
    growth = _annualised_growth(yearly, ["country", "category_name"], cutoff)
    rank = F.rank().over(Window.partitionBy("country").orderBy(F.desc("mean_growth")))
    return (growth.select("country", "category_name", "avg_yearly_growth_pct", rank.alias("growth_rank"))
            .orderBy("country", "growth_rank", "category_name"))


def monthly_trend(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                  start: dt.date = SALES_START) -> DataFrame:
    """Units per calendar month (1-12), pooled over the full years before the cutoff year.

    Every current sale counts whatever its store or product; months are not
    adjusted for their length.
    """
    v = _view(tables, cutoff, start)
    return (v.sales.where(before_year(F.col("sale_date"), cutoff.year))
            .groupBy(F.month("sale_date").alias("month"))
            .agg(F.sum("quantity").alias("total_units_sold"))
            .orderBy(F.desc_nulls_first("total_units_sold"), "month"))


def top_months_by_country(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                          start: dt.date = SALES_START, k: int = 3) -> DataFrame:
    """Each country's k best calendar months by units over full years, ties kept.

    The share is of the country's units over all twelve months, not only the
    kept ones.
    """
    v = _view(tables, cutoff, start)
    per_store = (v.sales.where(before_year(F.col("sale_date"), cutoff.year))
                 .groupBy("store_id", F.month("sale_date").alias("month"))
                 .agg(F.sum("quantity").alias("units")))
    monthly = (per_store.join(v.stores, "store_id")
               .groupBy("country", "month").agg(F.sum("units").alias("total_units")))
    by_country = Window.partitionBy("country")
    ranked = (monthly
              .withColumn("rank", F.rank().over(by_country.orderBy(F.desc_nulls_last("total_units"))))
              .withColumn("country_units", F.sum("total_units").over(by_country)))
    return (ranked.where(F.col("rank") <= k)
            .select("country", "month", "total_units",
                    percentage(F.col("total_units"), F.col("country_units"), 1).alias("pct_of_country_total"),
                    "rank")
            .orderBy("country", "rank", "month"))


def declining_stores(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                     start: dt.date = SALES_START) -> DataFrame:
    """Store years ending two consecutive strict falls in units, over full years.

    Years without sales are skipped rather than read as zero, so a fall is
    measured against the previous year the store sold in. A store can have
    several such years.
    """
    v = _view(tables, cutoff, start)
    yearly = (v.sales.where(before_year(F.col("sale_date"), cutoff.year))
              .groupBy("store_id", F.year("sale_date").alias("sales_year"))
              .agg(F.sum("quantity").alias("units_this_year")))
    w = Window.partitionBy("store_id").orderBy("sales_year")
    falls = (yearly
             .withColumn("units_last_year", F.lag("units_this_year", 1).over(w))
             .withColumn("units_two_years_ago", F.lag("units_this_year", 2).over(w))
             .where((F.col("units_this_year") < F.col("units_last_year"))
                    & (F.col("units_last_year") < F.col("units_two_years_ago"))))
    return (falls.join(v.stores, "store_id")
            .select("store_id", "store_name", "city", "country", "sales_year",
                    "units_two_years_ago", "units_last_year", "units_this_year")
            .orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("city"), "store_id", "sales_year"))


def declining_store_share(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                          start: dt.date = SALES_START) -> DataFrame:
    """Share of all store ids (with or without sales) showing a two-year decline."""
    declining = (declining_stores(tables, cutoff, start)
                 .agg(F.countDistinct("store_id").alias("unique_declining_stores")))
    total = tables.stores.agg(F.countDistinct("store_id").alias("total_stores"))
    return (declining.crossJoin(F.broadcast(total))
            .select("unique_declining_stores", "total_stores",
                    percentage(F.col("unique_declining_stores"), F.col("total_stores"), 1)
                    .alias("pct_of_total_stores")))


def premium_share_by_country(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                             start: dt.date = SALES_START) -> DataFrame:
    """Share of each country's sales that are of premium-priced products.

    Premium means a price strictly above the unweighted mean catalogue price
    (one price per product id, nulls left out). The test is written as
    price * count > sum so no rounded mean is involved. Counts sales, not
    units.
    """
    v = _view(tables, cutoff, start)
    stats = v.products.agg(F.sum("price").alias("price_sum"), F.count("price").alias("price_count"))
    flagged = (v.products.crossJoin(F.broadcast(stats))
               .select("product_id",
                       F.coalesce(F.col("price") * F.col("price_count") > F.col("price_sum"), F.lit(False))
                       .alias("premium")))
    per_pair = v.sales.groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.join(flagged, "product_id").join(v.stores, "store_id")
            .groupBy("country")
            .agg(F.sum("n").alias("total_transactions"),
                 F.sum(F.when(F.col("premium"), F.col("n")).otherwise(0)).alias("premium_transactions"))
            .select("country", "total_transactions", "premium_transactions",
                    percentage(F.col("premium_transactions"), F.col("total_transactions"))
                    .alias("premium_percentage"))
            .orderBy(F.desc_nulls_first("premium_percentage"), "country"))


def revenue_by_country_year(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                            start: dt.date = SALES_START) -> DataFrame:
    """Revenue, units and number of sales per country and sale year."""
    v = _view(tables, cutoff, start)
    per_key = (v.sales.where(F.col("sale_date").isNotNull())
               .groupBy("store_id", "product_id", F.year("sale_date").alias("sale_year"))
               .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n")))
    return (per_key.join(v.products, "product_id").join(v.stores, "store_id")
            .groupBy("country", "sale_year")
            .agg(money(F.sum(F.col("units") * F.col("price"))).alias("revenue"),
                 F.sum("units").alias("units"), F.sum("n").alias("sales_count"))
            .orderBy("country", "sale_year"))


def revenue_rollup(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                   start: dt.date = SALES_START) -> DataFrame:
    """Revenue and units by country, category and year with rollup subtotals.

    grouping_level 0 is per country, category and year; 1 per country and
    category; 2 per country; 3 the grand total. The finest level is summed
    first, so the rollup expands only the aggregated rows.
    """
    v = _view(tables, cutoff, start)
    per_key = (v.sales.where(F.col("sale_date").isNotNull())
               .groupBy("store_id", "product_id", F.year("sale_date").alias("sale_year"))
               .agg(F.sum("quantity").alias("units")))
    finest = (per_key.join(v.products, "product_id").join(v.category, "category_id")
              .join(v.stores, "store_id")
              .groupBy("country", "category_name", "sale_year")
              .agg(F.sum(F.col("units") * F.col("price")).alias("revenue"), F.sum("units").alias("units")))
    level = (F.grouping("country") + F.grouping("category_name") + F.grouping("sale_year")).cast("int")
    return (finest.rollup("country", "category_name", "sale_year")
            .agg(level.alias("grouping_level"), money(F.sum("revenue")).alias("revenue"),
                 F.sum("units").alias("units"))
            .select("grouping_level", "country", "category_name", "sale_year", "revenue", "units")
            .orderBy("grouping_level", "country", "category_name", "sale_year"))


def top_stores_per_country(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                           start: dt.date = SALES_START, k: int = 5) -> DataFrame:
    """The k highest-revenue store ids in each country, ties kept.

    The rank filter lets Spark cut each partition to its top rows per country
    before the shuffle, so a country with many stores does not move them all.
    """
    v = _view(tables, cutoff, start)
    per_pair = v.sales.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"))
    per_store = (per_pair.join(v.products, "product_id")
                 .groupBy("store_id").agg(F.sum(F.col("units") * F.col("price")).alias("revenue"))
                 .where(F.col("revenue").isNotNull())
                 .join(v.stores, "store_id"))
    rank = F.rank().over(Window.partitionBy("country").orderBy(F.desc("revenue")))
    return (per_store.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("country", "store_id", "store_name", money(F.col("revenue")).alias("revenue"), "rank")
            .orderBy("country", "rank", "store_id"))


def top_products_per_category(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                              start: dt.date = SALES_START, k: int = 3) -> DataFrame:
    """The k product names with the highest revenue in each category, ties kept."""
    v = _view(tables, cutoff, start)
    per_product = v.sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    revenue = (per_product.join(v.products, "product_id").join(v.category, "category_id")
               .groupBy("category_name", "product_name")
               .agg(F.sum(F.col("units") * F.col("price")).alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    rank = F.rank().over(Window.partitionBy("category_name").orderBy(F.desc("revenue")))
    return (revenue.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("category_name", "product_name", money(F.col("revenue")).alias("revenue"), "rank")
            .orderBy("category_name", "rank", "product_name"))


def _category_months(v: CurrentView) -> DataFrame:
    per_product = (v.sales.where(F.col("sale_date").isNotNull())
                   .groupBy("product_id", month_start(F.col("sale_date")).alias("month_start"))
                   .agg(F.sum("quantity").alias("units")))
    return (per_product.join(v.products, "product_id").join(v.category, "category_id")
            .groupBy("category_name", "month_start")
            .agg(F.sum(F.col("units") * F.col("price")).alias("revenue"), F.sum("units").alias("units")))


def monthly_category_revenue(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                             start: dt.date = SALES_START) -> DataFrame:
    """Revenue and units per category and month, with change on the preceding calendar month.

    The change is missing when the preceding calendar month has no row for
    the category (a gap is not compared across) or its revenue is zero.
    """
    v = _view(tables, cutoff, start)
    monthly = _category_months(v)
    w = Window.partitionBy("category_name").orderBy("month_start")
    prior_month = F.lag("month_start").over(w)
    prior = F.when(prior_month == F.add_months(F.col("month_start"), -1), F.lag("revenue").over(w))
    return (monthly.withColumn("prior", prior)
            .select("category_name", "month_start", money(F.col("revenue")).alias("revenue"), "units",
                    money_percentage(F.col("revenue") - F.col("prior"), F.col("prior"), 2, 12)
                    .alias("mom_change_pct"))
            .orderBy("category_name", "month_start"))


def running_revenue_by_category(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                                start: dt.date = SALES_START) -> DataFrame:
    """Cumulative revenue per category, month by month."""
    v = _view(tables, cutoff, start)
    w = (Window.partitionBy("category_name").orderBy("month_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_category_months(v)
            .select("category_name", "month_start", money(F.col("revenue")).alias("revenue"),
                    money(F.sum("revenue").over(w)).alias("cumulative_revenue"))
            .orderBy("category_name", "month_start"))


def store_monthly_units(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                        start: dt.date = SALES_START) -> DataFrame:
    """Units and number of sales per store id as stored and calendar month."""
    v = _view(tables, cutoff, start)
    return (_units_by(v.sales.where(F.col("sale_date").isNotNull()), "store_id",
                      month_start(F.col("sale_date")).alias("month_start"))
            .orderBy("store_id", "month_start"))


def store_sales_gap_days(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                         start: dt.date = SALES_START) -> DataFrame:
    """The longest stretch without sales per store id, over its distinct sale dates.

    Sales are first reduced to distinct (store, day) pairs, so the window
    sorts at most one row per store and day however many sales a store has.
    """
    v = _view(tables, cutoff, start)
    days = v.sales.where(F.col("sale_date").isNotNull()).select("store_id", "sale_date").distinct()
    w = Window.partitionBy("store_id").orderBy("sale_date")
    gaps = (days.withColumn("prev", F.lag("sale_date").over(w))
            .withColumn("gap", F.datediff("sale_date", "prev")))
    # Largest gap first, then the earliest pair among equal gaps.
    # min_by skips rows whose ordering is null: each store's first day has no gap.
    order = F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), F.col("prev")))
    best = F.min_by(F.struct("gap", "prev"), order)
    return (gaps.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("sales_days"), best.alias("best"))
            .select("store_id", "sales_days", F.col("best.gap").alias("max_gap_days"),
                    F.col("best.prev").alias("gap_start"))
            .orderBy("store_id"))


def country_category_share(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                           start: dt.date = SALES_START) -> DataFrame:
    """Each category's share of its country's revenue."""
    v = _view(tables, cutoff, start)
    per_key = (v.sales.where(F.col("sale_date").isNotNull())
               .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units")))
    shares = (per_key.join(v.products, "product_id").join(v.category, "category_id")
              .join(v.stores, "store_id")
              .groupBy("country", "category_name")
              .agg(F.sum(F.col("units") * F.col("price")).alias("revenue")))
    country_revenue = F.sum("revenue").over(Window.partitionBy("country"))
    return (shares.withColumn("country_revenue", country_revenue)
            .select("country", "category_name", money(F.col("revenue")).alias("revenue"),
                    money_percentage(F.col("revenue"), F.col("country_revenue")).alias("share_pct"))
            .orderBy("country", F.desc_nulls_last("revenue"), "category_name"))


def store_revenue_concentration(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                                start: dt.date = SALES_START) -> DataFrame:
    """Share of each country's revenue taken by its top physical store; of equal ones that with the smallest id."""
    v = _view(tables, cutoff, start)
    per_store = (_units_by(v.sales, "store_id", "product_id").join(v.products.select("product_id", "price"), "product_id")
                 .groupBy("store_id").agg(F.sum(F.col("units") * F.col("price")).alias("revenue"))
                 .join(v.physical_stores, "store_id")
                 .groupBy("canonical_store_id", "store_name", "city", "country").agg(money(F.sum("revenue")).alias("revenue"))
                 .where("revenue IS NOT NULL"))
    top = F.min_by(F.struct("canonical_store_id", "store_name", "city", "revenue"), F.struct(-F.col("revenue"), "canonical_store_id"))
    return (per_store.groupBy("country")
            .agg(F.count(F.lit(1)).alias("stores_with_revenue"), top.alias("top"), money(F.sum("revenue")).alias("country_revenue"))
            .select("country", "stores_with_revenue", "top.canonical_store_id", "top.store_name", "top.city",
                    F.col("top.revenue").alias("top_store_revenue"), "country_revenue",
                    money_percentage(F.col("top.revenue"), F.col("country_revenue")).alias("top_store_share_pct"))
            .orderBy("country"))


def like_for_like_growth(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START) -> DataFrame:
    """Yearly revenue growth per country over physical stores with sales in every month of the year and the year before.

    Openings and closures don't distort it. Only full years before the cutoff's year are compared.
    """
    v = _view(tables, cutoff, start)
    months = _units_by(v.sales.where(before_year(F.col("sale_date"), cutoff.year)), "store_id", "product_id",
                       month_start(F.col("sale_date")).alias("sale_month"))
    whole_years = (months.join(v.products.select("product_id", "price"), "product_id").join(v.physical_stores, "store_id")
                   .groupBy("canonical_store_id", "country", F.year("sale_month").alias("sale_year"))
                   .agg(F.coalesce(money(F.sum(F.col("units") * F.col("price"))), F.lit(0)).alias("revenue"),
                        F.count_distinct(F.month("sale_month")).alias("months"))
                   .where("months = 12"))
    by_year = Window.partitionBy("canonical_store_id").orderBy("sale_year")
    compared = (whole_years.withColumns({"previous_revenue": F.lag("revenue").over(by_year),
                                         "previous_year": F.lag("sale_year").over(by_year)})
                .where("previous_year = sale_year - 1"))
    return (compared.groupBy("country", "sale_year")
            .agg(F.count(F.lit(1)).alias("stores_compared"), money(F.sum("previous_revenue")).alias("previous_revenue"),
                 money(F.sum("revenue")).alias("revenue"))
            .withColumn("growth_pct", money_percentage(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")))
            .orderBy("country", "sale_year"))


def restated_monthly_revenue(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                             close_day: int = 4) -> DataFrame:
    """Each month's revenue as known when it closed against what it is now, split into late sales and corrections.

    A month closes at the start of close_day in the next month. Of a sale's
    versions only the last before each closing can matter, so those are kept
    first: whatever is re-sent, a sale has at most one row per closing.
    """
    v = _view(tables, cutoff, start)
    # the first month whose closing a row is in time for
    closing = month_start(F.date_sub(F.to_date("loaded_at"), close_day - 1))
    versions = latest_per_key(tables.store_sales.select("sale_id", "sale_date", "product_id", "quantity", "loaded_at")
                              .withColumn("closing", closing), ["sale_id", "closing"], "loaded_at")
    following = F.lead("closing").over(Window.partitionBy("sale_id").orderBy("closing"))
    counted = (versions.withColumns({"sale_month": month_start(F.col("sale_date")), "following": following})
               .where(F.col("sale_date").isNotNull() & in_window(F.col("sale_date"), start, cutoff))
               .withColumns({"reported": (F.col("closing") <= F.col("sale_month"))
                             & (F.col("following").isNull() | (F.col("following") > F.col("sale_month"))),
                             "current": F.col("following").isNull()})
               .withColumn("in_time", F.max("reported").over(Window.partitionBy("sale_id", "sale_month")))
               .where("reported OR current"))

    def units_if(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("quantity")))

    per_product = counted.groupBy("sale_month", "product_id").agg(
        units_if("reported").alias("reported"), units_if("current AND NOT in_time").alias("late"), units_if("current").alias("current"))

    def revenue_of(units: str):
        return money(F.coalesce(F.sum(F.col(units) * F.col("price")), F.lit(0)))

    reported, late, current = (F.col(f"{kind}_revenue") for kind in ("reported", "late", "current"))
    return (per_product.join(v.products.select("product_id", "price"), "product_id", "left").groupBy("sale_month")
            .agg(*[revenue_of(kind).alias(f"{kind}_revenue") for kind in ("reported", "late", "current")])
            .select("sale_month", "reported_revenue", "late_revenue", money(current - reported - late).alias("correction_revenue"),
                    "current_revenue", money_percentage(current - reported, reported).alias("change_pct"))
            .orderBy("sale_month"))
