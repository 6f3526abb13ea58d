"""Product batches to call back because they fail far more often than their category."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START, month_start
from shelflife.functions.rules import NON_PHYSICAL, physical
from shelflife.sources.tables import RetailTables
from shelflife.streaming.state import write_once


def chance_of_failures(failed: int, sales: int, rate: float) -> float:
    """Probability that at least ``failed`` of ``sales`` goods fail when each fails on its own with probability ``rate``.

    The shorter tail is summed, outwards from its largest term, until nothing is added any more.
    """
    if failed == 0 or rate >= 1:
        return 1.0
    upper = failed > sales * rate
    at, odds = (failed if upper else failed - 1), rate / (1 - rate)
    term = math.exp(math.lgamma(sales + 1) - math.lgamma(at + 1) - math.lgamma(sales - at + 1)
                    + at * math.log(rate) + (sales - at) * math.log1p(-rate))
    tail = 0.0
    while tail + term != tail:
        tail += term
        term *= (sales - at) / (at + 1) * odds if upper else at / (sales - at + 1) / odds
        at += 1 if upper else -1
    return min(tail, 1.0) if upper else max(1 - tail, 0.0)


@F.pandas_udf(T.DoubleType())
def _chance(failed: pd.Series, sales: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series([chance_of_failures(*batch) for batch in zip(failed, sales, rate, strict=True)], dtype="float64")


def recall_candidates(tables: RetailTables, work_dir: str, failure_days: int = 180, false_alarms: float = 0.05,
                      cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START, non_physical=NON_PHYSICAL) -> DataFrame:
    """Judge every batch, the goods of one product sold in one month, by its failures; return all batches.

    A sale failed when it has a claim within ``failure_days``; sales too young to tell are left out. A batch
    is recalled when so many failures are that unlikely at its category's rate that all batches
    together would give fewer than ``false_alarms`` recalls by chance. The sales of recalled batches that
    haven't failed yet are written to ``{work_dir}/call_back``.
    """
    spark, v = tables.category.sparkSession, CurrentView(tables, cutoff - dt.timedelta(days=failure_days), start)
    goods = v.product_category("inner").where(physical(F.col("category_name"), non_physical)).select("product_id", "category_name")
    in_time = F.exists("claim_days", lambda day: day["claim_date"] <= F.date_add("sale_date", failure_days))
    write_once(v.sales_with_claim_days().where("sale_date IS NOT NULL").join(goods, "product_id").select(
        "sale_id", "store_id", "product_id", month_start(F.col("sale_date")).alias("sale_month"), "category_name",
        F.coalesce(in_time, F.lit(False)).alias("failed")), f"{work_dir}/judged_sales")
    sold = spark.read.parquet(f"{work_dir}/judged_sales")

    batches = sold.groupBy("product_id", "sale_month", "category_name").agg(
        F.count(F.lit(1)).alias("sales_count"), F.count_if("failed").alias("failed_sales"))
    rates = batches.groupBy("category_name").agg((F.sum("failed_sales") / F.sum("sales_count")).alias("base_rate"))
    total = batches.agg(F.count(F.lit(1)).alias("batches"))
    write_once(batches.join(rates, "category_name").withColumn("chance", _chance("failed_sales", "sales_count", "base_rate"))
               .crossJoin(F.broadcast(total))  # one row
               .select("product_id", "sale_month", "category_name", "sales_count", "failed_sales", "base_rate", "chance",
                       (F.col("chance") * F.col("batches") < false_alarms).alias("recall")), f"{work_dir}/batches")
    judged = spark.read.parquet(f"{work_dir}/batches")
    write_once(sold.where("NOT failed").join(judged.where("recall"), ["product_id", "sale_month"], "left_semi")
               .select("sale_id", "store_id", "product_id"), f"{work_dir}/call_back")
    return judged
