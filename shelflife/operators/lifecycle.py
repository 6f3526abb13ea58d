"""Product lifecycle: new-product reliance, adoption speed, cannibalization,
regional winners and losers.

A sale is valid once its product is on sale (sale_date >= launch_date).
Sales are joined to the catalogue first and then summed by what an answer
needs. Sums per product and day would be nearly as many rows as the sales and
would all have to be shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import (DEFAULT_CUTOFF, SALES_START, add_months, in_year,
                                       month_index, month_start)
from shelflife.functions.ratios import money, money_percentage, percentage, rounded_quotient
from shelflife.functions.rules import valid_sale
from shelflife.sources.tables import RetailTables

DEFAULT_YEAR = 2023


def dated_sales(sales: DataFrame) -> DataFrame:
    """Product id, sale day, units and a count of one for each dated sale, to be summed."""
    return (sales.where(F.col("sale_date").isNotNull())
            .select("product_id", "sale_date", F.col("quantity").cast("bigint").alias("units"),
                    F.lit(1).cast("bigint").alias("sales_count")))


def _valid_sales(v: CurrentView, all_dates: bool = False) -> DataFrame:
    """Dated sales with their product, on or after its launch.

    The catalogue is small beside the sales, so it is sent to them whatever
    the broadcast limit. Otherwise all sales would move, a tenth of them to the
    one task of the best-selling product.
    """
    dated = dated_sales(v.all_sales if all_dates else v.sales)
    return (dated.join(F.broadcast(v.products), "product_id")
            .where(valid_sale(F.col("sale_date"), F.col("launch_date"))))


def _group_label(launch_year: Column, year: Column) -> Column:
    return (F.when(launch_year == year, F.concat(F.lit("New Product in "), year.cast("string")))
            .otherwise(F.concat(F.lit("Legacy Product (<"), year.cast("string"), F.lit(")"))))


def new_product_dependency(tables: RetailTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Split one year's valid revenue between that year's launches and older products."""
    v = CurrentView(tables)
    valid = _valid_sales(v, all_dates=True).where(in_year(F.col("sale_date"), year))
    groups = (valid.groupBy(_group_label(F.year("launch_date"), F.lit(year)).alias("product_group"))
              .agg(F.sum(F.col("units") * F.col("price")).alias("total_revenue")))
    both = F.sum("total_revenue").over(Window.partitionBy())
    return (groups.withColumn("both", both)
            .select("product_group", money(F.col("total_revenue")).alias("total_revenue"),
                    money_percentage(F.col("total_revenue"), F.col("both")).alias("percentage_contribution"))
            .orderBy("product_group"))


def new_vs_legacy_revenue_by_year(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                                  start: dt.date = SALES_START) -> DataFrame:
    """For every sale year, valid revenue split between that year's launches and older products."""
    v = CurrentView(tables, cutoff, start)
    valid = _valid_sales(v).withColumn("sale_year", F.year("sale_date"))
    groups = (valid.groupBy("sale_year",
                            _group_label(F.year("launch_date"), F.col("sale_year")).alias("product_group"))
              .agg(F.sum(F.col("units") * F.col("price")).alias("total_revenue")))
    year_total = F.sum("total_revenue").over(Window.partitionBy("sale_year"))
    return (groups.withColumn("year_total", year_total)
            .select("sale_year", "product_group", money(F.col("total_revenue")).alias("total_revenue"),
                    money_percentage(F.col("total_revenue"), F.col("year_total"))
                    .alias("percentage_contribution"))
            .orderBy("sale_year", "product_group"))


def adoption_speed(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                   start: dt.date = SALES_START, min_months: int = 6) -> DataFrame:
    """Each product name's best calendar month of valid sales and the months from launch to it.

    Only products launched at least ``min_months`` before the cutoff are
    observed long enough. Units are summed per name and launch date, but the
    best month is chosen per name only, so products sharing a name compete;
    tied best months are all kept. Months to peak compares calendar months
    and ignores the day.
    """
    v = CurrentView(tables, cutoff, start)
    launch_limit = add_months(cutoff, -min_months)
    valid = _valid_sales(v).where(F.col("launch_date") <= F.lit(launch_limit))
    monthly = (valid.groupBy("product_name", "launch_date",
                             F.year("sale_date").alias("peak_year"), F.month("sale_date").alias("peak_month"))
               .agg(F.sum("units").alias("peak_sales_volume")))
    rank = F.rank().over(Window.partitionBy("product_name").orderBy(F.desc_nulls_last("peak_sales_volume")))
    months = ((F.col("peak_year") - F.year("launch_date")) * 12
              + F.col("peak_month") - F.month("launch_date")).cast("int")
    return (monthly.withColumn("r", rank).where(F.col("r") == 1)
            .select("product_name", "launch_date", "peak_year", "peak_month", "peak_sales_volume",
                    months.alias("months_to_peak"))
            .orderBy("months_to_peak", "product_name", "launch_date", "peak_year", "peak_month"))


def adoption_summary(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                     start: dt.date = SALES_START, min_months: int = 6) -> DataFrame:
    """Mean, median, fastest and slowest months to peak over the adoption-speed rows.

    The median is exact with linear interpolation; the mean is rounded to one
    place half away from zero.
    """
    speed = adoption_speed(tables, cutoff, start, min_months)
    return speed.agg(
        rounded_quotient(F.sum("months_to_peak"), F.count("months_to_peak"), 1).alias("avg_months_to_peak"),
        F.percentile(F.col("months_to_peak"), F.lit(0.5)).cast("double").alias("median_months_to_peak"),
        F.min("months_to_peak").alias("fastest"),
        F.max("months_to_peak").alias("slowest"))


def cannibalization(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                    start: dt.date = SALES_START) -> DataFrame:
    """Change in units of older same-category products around each launch.

    For a launch in month m, ``sales_before`` sums the valid units of products
    of the same category launched strictly earlier, in month m - 1, and
    ``sales_after`` in month m + 1. Products sharing name and launch date are
    one row, taking the larger value of each side. There is no censoring near
    the cutoff, so launches in the last month see no following month.

    Instead of joining every sale to every later launch, valid units are
    summed per (category, launch date, month) once, and each distinct
    (category, launch date) probes only the two months it needs.
    """
    v = CurrentView(tables, cutoff, start)
    launched = v.products.where(F.col("launch_date").isNotNull() & F.col("category_id").isNotNull())
    older_units = (_valid_sales(v).where(F.col("category_id").isNotNull())
                   .groupBy("category_id", F.col("launch_date").alias("older_launch"),
                            month_index(F.col("sale_date")).alias("sale_month"))
                   .agg(F.sum("units").alias("units")))
    probes = (launched.select("category_id", "launch_date").distinct()
              .withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
              .withColumn("sale_month", month_index(F.col("launch_date")) + F.col("side")))
    sided = (probes.join(older_units, ["category_id", "sale_month"])
             .where(F.col("older_launch") < F.col("launch_date"))
             .groupBy("category_id", "launch_date")
             .agg(F.sum(F.when(F.col("side") == -1, F.col("units"))).alias("before"),
                  F.sum(F.when(F.col("side") == 1, F.col("units"))).alias("after")))
    per_product = (launched.join(sided, ["category_id", "launch_date"], "left")
                   .groupBy(F.col("product_name").alias("new_product_name"), "launch_date")
                   .agg(F.coalesce(F.max("before"), F.lit(0)).cast("bigint").alias("sales_before"),
                        F.coalesce(F.max("after"), F.lit(0)).cast("bigint").alias("sales_after")))
    change = F.when(F.col("sales_before") == 0, F.lit(0).cast("decimal(10,2)")).otherwise(
        rounded_quotient((F.col("sales_after") - F.col("sales_before")) * F.lit(100), F.col("sales_before"), 2))
    return (per_product.where((F.col("sales_before") > 0) | (F.col("sales_after") > 0))
            .select("new_product_name", "launch_date", "sales_before", "sales_after",
                    change.alias("cannibalization_percentage"))
            .orderBy("cannibalization_percentage", "new_product_name", "launch_date"))


def local_product_failures(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                           start: dt.date = SALES_START, top: int = 5, bottom: int = 10) -> DataFrame:
    """Product names in one country's top ``top`` yet another country's bottom ``bottom``.

    Ranks are by units with ties equal and gaps after; names unsold in a
    country are not ranked there. Both rank filters are pushed into the
    window, so only the top and bottom rows per country reach the self-join.
    """
    v = CurrentView(tables, cutoff, start)
    per_key = v.sales.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"))
    sold = (per_key.join(v.stores, "store_id").join(v.products, "product_id")
            .where(F.col("country").isNotNull())
            .groupBy("country", "product_name").agg(F.sum("units").alias("total_sold")))
    by_country = Window.partitionBy("country")
    tops = (sold.withColumn("rank_top", F.rank().over(by_country.orderBy(F.desc_nulls_last("total_sold"))))
            .where(F.col("rank_top") <= top)
            .select("product_name", F.col("country").alias("top_country"), "rank_top",
                    F.col("total_sold").alias("top_sold")))
    bottoms = (sold.withColumn("rank_bottom", F.rank().over(by_country.orderBy(F.asc_nulls_last("total_sold"))))
               .where(F.col("rank_bottom") <= bottom)
               .select("product_name", F.col("country").alias("bottom_country"), "rank_bottom",
                       F.col("total_sold").alias("bottom_sold")))
    return (tops.join(bottoms, "product_name").where(F.col("top_country") != F.col("bottom_country"))
            .select("product_name", "top_country", "rank_top", "top_sold",
                    "bottom_country", "rank_bottom", "bottom_sold")
            .orderBy("product_name", "top_country", "bottom_country"))


def prelaunch_sales_by_year(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                            start: dt.date = SALES_START) -> DataFrame:
    """Share of each year's sales made before the product's launch."""
    v = CurrentView(tables, cutoff, start)
    dated = dated_sales(v.sales).withColumn("sale_year", F.year("sale_date"))
    launches = v.products.select("product_id", "launch_date")
    return (dated.join(launches, "product_id", "left")
            .groupBy("sale_year")
            .agg(F.sum(F.when(F.col("sale_date") < F.col("launch_date"), F.col("sales_count")).otherwise(0))
                 .alias("invalid_sales_count"),
                 F.sum("sales_count").alias("total_sales_count"))
            .select("sale_year", "invalid_sales_count", "total_sales_count",
                    percentage(F.col("invalid_sales_count"), F.col("total_sales_count")).alias("pct_invalid"))
            .orderBy("sale_year"))


def product_lifetime_sales(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                           start: dt.date = SALES_START) -> DataFrame:
    """Per product id: valid sales, units, revenue and first and last valid sale day."""
    v = CurrentView(tables, cutoff, start)
    per_product = (_valid_sales(v).groupBy("product_id")
                   .agg(F.sum("sales_count").alias("valid_sales"), F.sum("units").alias("valid_units"),
                        F.min("sale_date").alias("first_sale_date"), F.max("sale_date").alias("last_sale_date")))
    return (v.products.join(per_product, "product_id", "left")
            .select("product_id", "product_name", "launch_date",
                    F.coalesce(F.col("valid_sales"), F.lit(0)).cast("bigint").alias("valid_sales"),
                    "valid_units", money(F.col("valid_units") * F.col("price")).alias("revenue"),
                    "first_sale_date", "last_sale_date")
            .orderBy("product_id"))


def launch_month_units(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                       start: dt.date = SALES_START) -> DataFrame:
    """Units each product sold in its launch month and the two calendar months after."""
    v = CurrentView(tables, cutoff, start)
    monthly = (_valid_sales(v).groupBy("product_id", month_start(F.col("sale_date")).alias("month_start"))
               .agg(F.sum("units").alias("month_units")))
    slots = (v.products.where(F.col("launch_date").isNotNull())
             .select("product_id", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("month_offset"),
                     month_start(F.col("launch_date")).alias("launch_month"))
             .withColumn("month_start", F.add_months("launch_month", F.col("month_offset"))))
    return (slots.join(monthly, ["product_id", "month_start"], "left")
            .select("product_id", F.col("month_offset").cast("int").alias("month_offset"), "month_start",
                    F.coalesce(F.col("month_units"), F.lit(0)).cast("bigint").alias("units"))
            .orderBy("product_id", "month_offset"))


def product_peak_month_by_country(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                                  start: dt.date = SALES_START) -> DataFrame:
    """Each product name's best calendar month by units in each country, ties kept."""
    v = CurrentView(tables, cutoff, start)
    per_key = (v.sales.where(F.col("sale_date").isNotNull())
               .groupBy("store_id", "product_id", month_start(F.col("sale_date")).alias("peak_month_start"))
               .agg(F.sum("quantity").alias("units")))
    monthly = (per_key.join(v.products, "product_id").join(v.stores, "store_id")
               .groupBy("country", "product_name", "peak_month_start").agg(F.sum("units").alias("peak_units")))
    rank = F.rank().over(Window.partitionBy("country", "product_name").orderBy(F.desc_nulls_last("peak_units")))
    return (monthly.withColumn("r", rank).where(F.col("r") == 1)
            .select("country", "product_name", "peak_month_start", "peak_units")
            .orderBy("country", "product_name", "peak_month_start"))
