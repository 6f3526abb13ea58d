"""Every version of each sale with the time it was in force, so that any past report can be rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflife.functions.current import latest_per_key
from shelflife.streaming.state import path_exists, write_once

VALUES = ["sale_date", "store_id", "product_id", "quantity"]


def _loads(spark: SparkSession, path: str) -> list[str]:
    """Folders of the loads that were written completely; the next load goes to the one after them."""
    loads: list[str] = []
    while path_exists(spark, f"{path}/load={len(loads) + 1}/_SUCCESS"):
        loads.append(f"{path}/load={len(loads) + 1}")
    return loads


def extend_sales_history(feed: DataFrame, path: str) -> None:
    """Append the versions that rows of the sales feed open to the history in ``path``.

    A row opens a version when it is its sale's first or differs from the version
    before it. Written versions never change: rows up to a sale's latest
    version are known already, because later loads carry later load times. So ``feed``
    may hold new rows only or all of them, and a rerun adds nothing. A load that was
    stopped is written anew.
    """
    spark = feed.sparkSession
    loads = _loads(spark, path)
    rows = feed.select("sale_id", F.col("loaded_at").alias("valid_from"), *VALUES).dropDuplicates(["sale_id", "valid_from"])
    values = F.struct(*VALUES)
    # a sale has at most one row per load here, which bounds what is sorted together
    before = F.lag(values).over(Window.partitionBy("sale_id").orderBy("valid_from"))
    if loads:
        written = spark.read.parquet(*loads).join(feed.select("sale_id").distinct(), "sale_id", "left_semi")
        latest = latest_per_key(written, "sale_id", "valid_from").select(
            "sale_id", F.col("valid_from").alias("_since"), values.alias("_latest"))
        rows = rows.join(latest, "sale_id", "left").where("_since IS NULL OR valid_from > _since")
        before = F.coalesce(before, "_latest")
    opened = rows.withColumn("_before", before).where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    write_once(opened.select("sale_id", "valid_from", *VALUES), f"{path}/load={len(loads) + 1}")


def sales_versions(spark: SparkSession, path: str) -> DataFrame:
    """The history in ``path``: each version's number, when it was in force (``valid_to`` is null for the current one) and what it changed.

    The sales as known at a moment t are the versions with valid_from <= t and valid_to null or later than t.
    """
    order = Window.partitionBy("sale_id").orderBy("valid_from")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in VALUES]))
    version = F.row_number().over(order)
    return spark.read.parquet(*_loads(spark, path)).select(
        "sale_id", version.alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *VALUES,
        F.when(version > 1, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
