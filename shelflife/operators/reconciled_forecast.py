"""Forecasts by category and country that add up to the forecasts of every total."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import SALES_START, month_index
from shelflife.sources.tables import RetailTables

PAIR = ("category_name", "country")
YEARS = 3   # full years that show how a year's sales are spread over its months
ROUNDS = 4  # of fitting; each brings the parts closer to both kinds of total


def _month(d: dt.date) -> int:
    return d.year * 12 + d.month


def _seasonal(monthly: DataFrame, level: str, origin: int, ahead: int) -> DataFrame:
    """(level, month, wanted): the last year's monthly mean, times what the month usually is of its year."""
    age = F.lit(origin) - F.col("month")  # 0 for the last known month
    target = F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("step")
    recent = monthly.where(age.between(0, 12 * YEARS - 1)).select(level, "month", "units", target)
    same_month = (F.col("month") - origin - F.col("step")) % 12 == 0
    all_years, that_month = F.sum("units"), F.sum(F.when(same_month, F.col("units")).otherwise(0))
    last_year = F.sum(F.when(age < 12, F.col("units")).otherwise(0))
    return recent.groupBy(level, (F.col("step") + origin).alias("month")).agg(
        F.greatest(F.coalesce(last_year * that_month / F.nullif(all_years, F.lit(0)), F.lit(0.0)), F.lit(0.0)).alias(f"{level}_total"))


def _forecast(monthly: DataFrame, origin: int, ahead: int) -> DataFrame:
    """(category_name, country, month, forecast) for the months behind ``origin``, from sales up to it.

    Totals are steadier than their parts. So categories and countries are
    forecast as such, and the pairs' recent shares are scaled to the one and the
    other in turn until they fit both.
    """
    known = monthly.where(F.col("month") <= origin)
    shares = known.where(F.col("month") > origin - 12).groupBy(*PAIR).agg(F.greatest(F.sum("units"), F.lit(0)).cast("double").alias("forecast"))
    parts = shares
    for level in PAIR:
        totals = known.groupBy(level, "month").agg(F.sum("units").alias("units"))
        parts = parts.join(_seasonal(totals, level, origin, ahead), [level] if level == PAIR[0] else [level, "month"])
    for _ in range(ROUNDS):
        for level in reversed(PAIR):
            now = F.sum("forecast").over(Window.partitionBy(level, "month"))  # one row per pair
            parts = parts.withColumn("forecast", F.coalesce(F.col("forecast") * F.col(f"{level}_total") / F.nullif(now, F.lit(0.0)), F.lit(0.0)))
    return parts.select(*PAIR, "month", "forecast")


def reconciled_units_forecast(tables: RetailTables, origins: tuple[dt.date, ...] = (dt.date(2024, 7, 31), dt.date(2024, 10, 31)),
                              ahead: int = 3) -> DataFrame:
    """Units of the ``ahead`` months behind each origin, per category and country, per category, per country and in total.

    An origin is the last day of a month; only sales up to it are used. In rows of totals the
    column that is summed over is null, and every total is the sum of its pairs. Months that
    have ended by the last origin come with their actual units.
    """
    v = CurrentView(tables)
    last = _month(origins[-1])
    monthly = (v.all_sales.where(F.col("sale_date").between(F.lit(SALES_START), F.lit(origins[-1])))
               .groupBy("product_id", "store_id", month_index(F.col("sale_date")).alias("month")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
               .join(v.product_category("inner").where("category_name IS NOT NULL").select("product_id", "category_name"), "product_id")
               .join(v.stores.where("country IS NOT NULL").select("store_id", "country"), "store_id")
               .groupBy(*PAIR, "month").agg(F.sum("units").alias("units")).checkpoint())
    forecasts = None
    for origin in map(_month, origins):
        made = _forecast(monthly, origin, ahead)
        forecasts = made if forecasts is None else forecasts.unionByName(made)
    months = F.explode(F.array(*[F.lit(_month(o) + step) for o in origins for step in range(1, ahead + 1)]))
    pairs = (monthly.select(*PAIR).distinct().select(*PAIR, months.alias("month")).join(forecasts, [*PAIR, "month"], "left")
             .join(monthly, [*PAIR, "month"], "left").fillna(0, ["forecast", "units"]))
    return (pairs.groupingSets([["month", *PAIR], ["month", PAIR[0]], ["month", PAIR[1]], ["month"]], "month", *PAIR)
            .agg(F.sum("forecast").alias("forecast_units"), F.sum("units").alias("units"))
            .select(F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1)).alias("month"), *PAIR,
                    "forecast_units", F.when(F.col("month") <= last, F.col("units")).alias("actual_units")))

