"""What a store should add to its range, judging by what sells elsewhere, and how much of its range to keep in stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START
from shelflife.sources.tables import RetailTables


def assortment_suggestions(tables: RetailTables, as_of: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START,
                           per_store: int = 10) -> DataFrame:
    """Products that each physical store hasn't sold in the 365 days up to as_of but that sell best elsewhere.

    The score is the product's share of all sales in that year. A store that
    sold n of the products finds its suggestions among the n + per_store best
    sellers, so only those are looked at, never every store with every product.
    """
    v = CurrentView(tables, as_of, start)
    past_year = v.sales.where(F.col("sale_date") > F.lit(max(as_of - dt.timedelta(days=365), start - dt.timedelta(days=1))))
    sold = (past_year.groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("sales"))
            .join(v.physical_stores.select("store_id", "canonical_store_id"), "store_id")
            .join(v.products.select("product_id"), "product_id")
            .groupBy("canonical_store_id", "product_id").agg(F.sum("sales").alias("sales")).checkpoint())
    ranges = sold.groupBy("canonical_store_id").agg((F.count(F.lit(1)) + per_store).alias("looked_at"))
    longest, total = ranges.agg(F.max("looked_at")).first()[0] or 0, sold.agg(F.sum("sales")).first()[0]
    # no store looks further than the widest range, which bounds the rows that are ranked together
    best = (sold.groupBy("product_id").agg(F.sum("sales").alias("sales")).orderBy(F.desc("sales"), "product_id").limit(longest)
            .withColumn("place", F.row_number().over(Window.orderBy(F.desc("sales"), "product_id"))))
    missing = (ranges.select("canonical_store_id", F.explode(F.sequence(F.lit(1), F.col("looked_at").cast("int"))).alias("place"))
               .join(best, "place").join(sold.select("canonical_store_id", "product_id"), ["canonical_store_id", "product_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("canonical_store_id").orderBy("place"))
    return (missing.withColumn("rank", rank).where(F.col("rank") <= per_store)
            .join(v.products.select("product_id", "product_name"), "product_id")
            .select("canonical_store_id", "product_id", "product_name", "rank", (F.col("sales") / F.lit(total)).alias("score"))
            .orderBy("canonical_store_id", "rank"))


def store_stock_levels(tables: RetailTables, as_of: dt.date = DEFAULT_CUTOFF, periods: int = 26, period_days: int = 14,
                       enough_percent: int = 95) -> DataFrame:
    """How many units of each product every physical store should keep, by its own sales in the periods up to as_of.

    The stock level covers what was sold in at least ``enough_percent`` of the periods, those
    without sales included. Periods that began before the product's launch don't count.
    """
    start = as_of - dt.timedelta(days=periods * period_days - 1)
    v = CurrentView(tables, as_of, start)
    sold = (v.sales.where("sale_date IS NOT NULL")
            .groupBy("store_id", "product_id", F.floor(F.datediff("sale_date", F.lit(start)) / period_days).cast("int").alias("period"))
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units")))
    before_launch = F.ceil(F.datediff("launch_date", F.lit(start)) / period_days).cast("int")
    launched = v.products.select("product_id", F.greatest(F.coalesce(before_launch, F.lit(0)), F.lit(0)).alias("first_period"))
    units = (sold.join(launched, "product_id").where("period >= first_period")
             .join(v.physical_stores.select("store_id", "canonical_store_id"), "store_id")
             .groupBy("canonical_store_id", "product_id", "first_period", "period").agg(F.sum("units").alias("units")))
    # one entry per period at most
    per_range = units.groupBy("canonical_store_id", "product_id", (periods - F.col("first_period")).alias("periods")).agg(
        F.collect_list("units").alias("sold"), F.sum("units").alias("total"))
    all_periods = F.array_sort(F.concat("sold", F.array_repeat(F.lit(0).cast("long"), F.col("periods") - F.size("sold"))))
    covered = F.ceil(F.col("periods") * enough_percent / 100).cast("int")
    return per_range.select("canonical_store_id", "product_id", "periods", (F.col("total") / F.col("periods")).alias("mean_units"),
                            F.greatest(F.element_at(all_periods, covered), F.lit(0).cast("long")).alias("stock_level"))
