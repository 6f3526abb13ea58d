"""Mending the loaded tables: one id per physical store, and rejected sales whose ids were only misspelt."""

from __future__ import annotations

import dataclasses
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView
from shelflife.plans.loading import judge_sales
from shelflife.sources.tables import RetailTables
from shelflife.streaming.state import write_once


def merge_duplicate_stores(tables: RetailTables, work_dir: str) -> DataFrame:
    """Write the stores and the current sales with one id per physical store; return what was merged, per store.

    The tables go to ``{work_dir}/stores.parquet`` and
    ``{work_dir}/store_sales.parquet``. Sales without a known store keep their
    id. ``work_dir`` must be new, or that of a stopped run, which is finished.
    """
    spark, v = tables.category.sparkSession, CurrentView(tables)
    ids = v.physical_stores.select("store_id", "canonical_store_id")
    staged = f"{work_dir}/sales_with_both_ids"
    write_once(v.all_sales.join(ids, "store_id", "left"), staged)
    sales = spark.read.parquet(staged)
    renamed = sales.withColumn("store_id", F.coalesce("canonical_store_id", "store_id"))
    write_once(renamed.select(tables.store_sales.columns), f"{work_dir}/store_sales.parquet")
    places = v.stores.groupBy("store_name", "city", "country").agg(
        F.min("store_id").alias("canonical_store_id"), F.count(F.lit(1)).alias("merged_ids"))
    write_once(places.withColumn("store_id", F.col("canonical_store_id")).select(tables.stores.columns), f"{work_dir}/stores.parquet")
    moved = sales.where("canonical_store_id IS NOT NULL").groupBy("canonical_store_id").agg(
        F.count(F.lit(1)).alias("total_sales"), F.count_if(F.col("store_id") != F.col("canonical_store_id")).alias("moved_sales"))
    return (places.join(moved, "canonical_store_id", "left").fillna(0, ["total_sales", "moved_sales"])
            .select("canonical_store_id", "store_name", "city", "country", "merged_ids", "total_sales", "moved_sales")
            .orderBy("canonical_store_id"))


def _plain(text: Column) -> Column:
    """Without spaces at both ends, A-Z in lower case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def _with_known_id(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Replace ids that aren't known by the one known id that differs only in case or outer spaces, if there is just one."""
    ids = known.select(column).where(F.col(column).isNotNull()).distinct()
    by_plain = (ids.groupBy(_plain(F.col(column)).alias("_plain")).agg(F.min(column).alias("_id"), F.count(F.lit(1)).alias("_fits"))
                .where("_fits = 1"))
    exact = ids.select(F.col(column).alias("_exact"))
    return (rows.join(exact, F.col(column) == F.col("_exact"), "left").join(by_plain, _plain(F.col(column)) == F.col("_plain"), "left")
            .withColumn(column, F.coalesce("_exact", "_id", column)).select(rows.columns))


def recover_quarantined_sales(tables: RetailTables, work_dir: str) -> DataFrame:
    """Repair misspelt store and product ids of rejected sales and judge those again; return all rejected rows.

    The sales table ``{work_dir}/sales`` gets the accepted rows and, as a
    part of its own, the recovered ones (``origin`` tells them apart); rows
    that still break a rule go to ``{work_dir}/sales_quarantine`` with it. Each
    part is written once, so a rerun on the same folder adds no row twice.
    """
    spark = tables.category.sparkSession
    write_once(judge_sales(tables).withColumnRenamed("reason", "first_reason"), f"{work_dir}/judged")
    judged = spark.read.parquet(f"{work_dir}/judged")
    rejected = judged.where("first_reason IS NOT NULL")
    repaired = _with_known_id(_with_known_id(rejected, "store_id", tables.stores), "product_id", tables.products)
    again = judge_sales(dataclasses.replace(tables, store_sales=repaired)).withColumnRenamed("reason", "remaining_reason")
    write_once(again, f"{work_dir}/judged_again")
    again = spark.read.parquet(f"{work_dir}/judged_again")
    columns = tables.store_sales.columns
    write_once(judged.where("first_reason IS NULL").select(columns), f"{work_dir}/sales/origin=accepted")
    write_once(again.where("remaining_reason IS NULL").select(columns), f"{work_dir}/sales/origin=recovered")
    write_once(again.where("remaining_reason IS NOT NULL").select(*columns, F.col("remaining_reason").alias("reason")),
               f"{work_dir}/sales_quarantine")
    return again
