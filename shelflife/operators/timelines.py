"""Developments over time: goods under warranty, shifts in stores' sales, effects and uptake of launches.

Sales are reduced to counts per day or month before anything is compared, so
what follows depends on the length of the calendar and the number of stores and
products, not on the number of sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START, month_index, month_start
from shelflife.functions.rules import NON_PHYSICAL, physical
from shelflife.sources.tables import RetailTables

WARRANTY_DAYS = 730


def goods_under_warranty(tables: RetailTables, warranty_days: int = WARRANTY_DAYS, cutoff: dt.date = DEFAULT_CUTOFF,
                         start: dt.date = SALES_START, non_physical=NON_PHYSICAL) -> DataFrame:
    """Sales and units under warranty and the claims filed on them, per day and physical category.

    Every sale adds to the day it is made and takes away from the day after its
    warranty ends; running totals over the days then give what is covered. A
    category has a row for each day from ``start`` to ``cutoff``.
    """
    v = CurrentView(tables, cutoff, start)
    categories = v.product_category("inner").where(physical(F.col("category_name"), non_physical)).select("product_id", "category_name")
    sold = (v.sales.where("sale_date IS NOT NULL").groupBy("product_id", "sale_date")
            .agg(F.count("*").alias("sales"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
            .join(categories, "product_id").groupBy("category_name", "sale_date").agg(F.sum("sales").alias("sales"), F.sum("units").alias("units")))
    ends = F.date_add("sale_date", warranty_days + 1)
    claimed = (v.claims_with_sales().where(F.col("claim_date").between(F.col("sale_date"), F.date_sub(ends, 1)))
               .groupBy("product_id", F.col("claim_date").alias("day")).agg(F.count("*").alias("claims")).join(categories, "product_id"))
    days = F.explode(F.sequence(F.lit(start), F.lit(cutoff)))
    changes = (sold.select("category_name", F.explode(F.array(
        F.struct(F.col("sale_date").alias("day"), F.col("sales"), F.col("units")),
        F.struct(ends.alias("day"), (-F.col("sales")).alias("sales"), (-F.col("units")).alias("units")))).alias("c"))
        .select("category_name", "c.*", F.lit(0).alias("claims")))
    none = [F.lit(0).alias(c) for c in ("sales", "units", "claims")]
    daily = (changes.unionByName(claimed.select("category_name", "day", *none[:2], "claims"))
             .unionByName(sold.select("category_name").distinct().select("category_name", days.alias("day"), *none))
             .where(F.col("day") <= F.lit(cutoff)).groupBy("category_name", "day").agg(*[F.sum(c).alias(c) for c in ("sales", "units", "claims")]))
    upto = Window.partitionBy("category_name").orderBy("day")  # at most one row per calendar day
    return daily.select("category_name", "day", F.sum("sales").over(upto).alias("sales_under_warranty"),
                        F.sum("units").over(upto).alias("units_under_warranty"), F.col("claims").alias("claims_filed"))


def store_level_shifts(tables: RetailTables, first_month: dt.date = dt.date(2020, 1, 1), last_month: dt.date = dt.date(2024, 10, 1),
                       least_months: int = 6) -> DataFrame:
    """The month that best divides each physical store's monthly units into two levels.

    The best division has the smallest squared differences from the two means,
    which is where the means lie furthest apart for the lengths of the parts.
    Months without sales count as zero. Stores with equal units in all months are left out.
    """
    v = CurrentView(tables)
    first = first_month.year * 12 + first_month.month
    n = last_month.year * 12 + last_month.month - first + 1
    month = month_index(F.col("sale_date")) - first
    monthly = (v.all_sales.where(month.between(0, n - 1)).groupBy("store_id", month.alias("month")).agg(F.sum("quantity").alias("units"))
               .join(v.physical_stores.select("store_id", "canonical_store_id"), "store_id")
               .groupBy("canonical_store_id", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("units")))
    # one entry per month at most
    series = monthly.groupBy("canonical_store_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("by_month"))
    units = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.try_element_at("by_month", i), F.lit(0.0)))
    series = series.withColumn("units", units).withColumns(
        {"total": _total(F.col("units")), "squares": _total(F.transform("units", lambda u: u * u))})

    def division(k: Column) -> Column:
        before = _total(F.slice("units", 1, k))
        apart = n * before - k * F.col("total")
        return F.struct((apart * apart / (k * (n - k))).alias("gain"), (-k).alias("order"), before.alias("before"))

    best = F.array_max(F.transform(F.sequence(F.lit(least_months), F.lit(n - least_months)), division))
    length = -F.col("best.order")
    return (series.where(F.array_min("units") < F.array_max("units")).withColumn("best", best).select(
        "canonical_store_id", F.add_months(F.lit(first_month), length).alias("shift_month"),
        (F.col("best.before") / length).alias("mean_before"), ((F.col("total") - F.col("best.before")) / (n - length)).alias("mean_after"),
        (F.col("best.gain") / (n * F.col("squares") - F.col("total") * F.col("total"))).alias("explained_share")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def launch_effect_on_older_products(tables: RetailTables, first_month: dt.date = dt.date(2020, 4, 1),
                                    last_month: dt.date = dt.date(2024, 7, 1), months: int = 3) -> DataFrame:
    """How sales of a category's older products changed around a launch, against categories without a launch.

    Compares the units of the ``months`` calendar months before and after each
    launch month, of products launched before all of these. What the categories without a launch did in the
    same time is taken as what would have happened anyway.
    """
    v = CurrentView(tables)
    products = v.products.where("category_id IS NOT NULL AND launch_date IS NOT NULL")
    launched, sold = month_index(F.col("launch_date")), month_index(F.col("sale_date"))
    monthly = (v.all_sales.groupBy("product_id", sold.alias("sold")).agg(F.sum("quantity").alias("units"))
               .join(products.select("product_id", "category_id", launched.alias("launched")), "product_id")
               .groupBy("category_id", "launched", "sold").agg(F.sum("units").alias("units")))
    # a month's sales lie before the launches of the next months and after those of the last ones
    around = F.explode(F.array(*[F.lit(i) for i in range(-months, months + 1) if i]))
    launch = F.col("sold") + F.col("ahead")
    changes = (monthly.select("*", around.alias("ahead")).where(F.col("launched") < launch - months).groupBy("category_id", launch.alias("month"))
               .agg(*[F.coalesce(F.sum(F.when(side, F.col("units"))), F.lit(0)).alias(name)
                      for name, side in (("before", F.col("ahead") > 0), ("after", F.col("ahead") < 0))]))
    launches = (products.where((F.col("launch_date") >= F.lit(first_month)) & (launched <= last_month.year * 12 + last_month.month))
                .groupBy("category_id", launched.alias("month"), month_start(F.col("launch_date")).alias("launch_month"))
                .agg(F.count("*").alias("launches")))
    quiet = (changes.join(launches, ["category_id", "month"], "left_anti").groupBy("month")
             .agg(F.sum("before").alias("control_before"), F.sum("after").alias("control_after")))
    found = launches.join(changes, ["category_id", "month"], "left").join(quiet, "month", "left").fillna(0)
    expected = F.col("before") * F.col("control_after") / F.col("control_before")
    return found.select(
        "category_id", "launch_month", "launches", F.col("before").alias("units_before"), F.col("after").alias("units_after"),
        "control_before", "control_after",
        F.when(F.least("before", "control_before", "control_after") > 0, 100 * (F.col("after") / expected - 1)).alias("effect_pct"))


def launch_uptake_order(tables: RetailTables, first_launch: dt.date = dt.date(2020, 1, 1), last_launch: dt.date = dt.date(2024, 5, 12),
                        cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """How early each physical store takes up new products, in days and in its place among the stores.

    A store takes a product up with its first sale on or after the launch.
    Products that only one store took up don't count.
    """
    v = CurrentView(tables, cutoff)
    launches = v.products.where(F.col("launch_date").between(F.lit(first_launch), F.lit(last_launch))).select("product_id", "launch_date")
    firsts = (v.all_sales.join(launches, "product_id").where(F.col("sale_date").between(F.col("launch_date"), F.lit(cutoff)))
              .groupBy("product_id", "store_id", "launch_date").agg(F.min("sale_date").alias("day"))
              .join(v.physical_stores.select("store_id", "canonical_store_id"), "store_id")
              .groupBy("product_id", "canonical_store_id", "launch_date").agg(F.min("day").alias("day")))
    per_launch = Window.partitionBy("product_id")  # one row per physical store
    placed = firsts.select("canonical_store_id", F.datediff("day", "launch_date").alias("days"), F.count("*").over(per_launch).alias("stores"),
                           F.rank().over(per_launch.orderBy("day")).alias("place")).where("stores > 1")
    return placed.groupBy("canonical_store_id").agg(
        F.count("*").alias("launches"), F.avg("days").alias("mean_days"),
        F.avg((F.col("place") - 1) / (F.col("stores") - 1)).alias("mean_position"))
