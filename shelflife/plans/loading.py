"""Loading the raw tables: keep one row per key, quarantine broken rows, publish the rest.

Tables load parents first (category, stores, products, store_sales,
warranty). A kept row is quarantined when a non-null foreign key finds no
loaded parent row or a text value exceeds its declared length. Each table is
judged once, the judged rows are written once, and the loaded and
quarantined tables are split from that written copy; children then read
their parents' keys from the published tables, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.current import latest_per_key, one_copy_per_row
from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START
from shelflife.sources.catalog import counts_frame, ensure_database, write_bucketed, write_table
from shelflife.sources.schemas import FOREIGN_KEYS, ID_LIMIT, PRIMARY_KEYS, TABLE_SCHEMAS, length_limit, string_columns
from shelflife.sources.tables import RetailTables


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule that fails, or null when all pass."""
    reason = None
    for name, failed in rules:
        test = F.coalesce(failed, F.lit(False))
        reason = F.when(test, F.lit(name)) if reason is None else reason.when(test, F.lit(name))
    return reason


def _key_lookup(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))


def _with_lookup(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Left-join a presence flag for ``column`` among ``keys`` (one match at most per row)."""
    lookup = _key_lookup(keys, key, flag)
    return df.join(lookup, df[column] == lookup[f"_{flag}_key"], "left").drop(f"_{flag}_key")


def _too_long(table: str) -> Column:
    return reduce(lambda a, b: a | b,
                  [F.coalesce(F.length(F.col(c)) > length_limit(c), F.lit(False)) for c in string_columns(table)])


def load_retail_tables(tables: RetailTables, database: str, work_dir: str, merged: tuple[str, ...] = ()) -> DataFrame:
    """Load, judge and publish the five tables; return per-table row accounting.

    Writes ``{database}.{table}`` with the loaded rows and
    ``{database}.{table}_quarantine`` with quarantined rows and their reason,
    replacing earlier output. rows_read = rows_superseded + rows_quarantined
    + rows_loaded for every table.

    ``merged`` names tables that hold one row per key already, as the feed
    loads leave them. They are judged where they lie, without a written copy,
    and published in buckets of their key, so that later joins by that key don't move them.
    """
    spark = tables.category.sparkSession
    ensure_database(spark, database)
    parents = {}
    for child, fk, parent, pk in FOREIGN_KEYS:
        parents.setdefault(child, []).append((fk, parent, pk))
    stats = []
    for table in TABLE_SCHEMAS:
        raw = getattr(tables, table)
        key = PRIMARY_KEYS[table]
        if table in merged:
            kept = raw
        elif table in ("store_sales", "warranty"):
            kept = latest_per_key(raw, key, "loaded_at")
        else:
            kept = one_copy_per_row(raw)
        judged = kept
        rules = []
        for fk, parent, pk in parents.get(table, []):
            flag = f"_has_{fk}"
            judged = _with_lookup(judged, fk, spark.table(f"`{database}`.`{parent}`"), pk, flag)
            rules.append((f"unknown_{parent}", F.col(fk).isNotNull() & F.col(flag).isNull()))
        rules.append(("too_long", _too_long(table)))
        judged = judged.withColumn("reason", _first_reason(rules)).select(*raw.columns, "reason")
        if table not in merged:
            staged_path = f"{work_dir}/staged/{table}"
            judged.write.mode("overwrite").parquet(staged_path)
            judged = spark.read.parquet(staged_path)
        accepted = judged.where(F.col("reason").isNull()).drop("reason")
        if table in merged:
            loaded = write_bucketed(accepted, database, table, key, int(spark.conf.get("spark.sql.shuffle.partitions"))).count()
        else:
            loaded = write_table(accepted, database, table)
        quarantined = write_table(judged.where(F.col("reason").isNotNull())
                                  .withColumn("table_name", F.lit(table)), database, f"{table}_quarantine")
        rows_read = raw.count()
        stats.append((table, rows_read, rows_read - loaded - quarantined, quarantined, loaded))
    return spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_superseded bigint, "
                                        "rows_quarantined bigint, rows_loaded bigint")


SALES_RULES = ("missing_field", "too_long", "unknown_store", "unknown_product", "bad_quantity", "impossible_date")
CLAIM_RULES = ("missing_field", "too_long", "unknown_sale", "claim_before_sale")


def judge_sales(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date = SALES_START) -> DataFrame:
    """Every raw sales row with the first rule it breaks in ``reason`` (null when accepted).

    Rows are judged on their own, so repeats are judged again.
    """
    sales = tables.store_sales
    judged = _with_lookup(sales, "store_id", tables.stores, "store_id", "_store_ok")
    judged = _with_lookup(judged, "product_id", tables.products, "product_id", "_product_ok")
    rules = [
        ("missing_field", F.col("sale_date").isNull() | F.col("store_id").isNull() | F.col("product_id").isNull()
         | F.col("quantity").isNull()),
        ("too_long", reduce(lambda a, b: a | b, [F.length(F.col(c)) > ID_LIMIT
                                                 for c in ("sale_id", "store_id", "product_id")])),
        ("unknown_store", F.col("_store_ok").isNull()),
        ("unknown_product", F.col("_product_ok").isNull()),
        ("bad_quantity", F.col("quantity") <= 0),
        ("impossible_date", (F.col("sale_date") < F.lit(start)) | (F.col("sale_date") > F.lit(cutoff))),
    ]
    return judged.withColumn("reason", _first_reason(rules)).select(*sales.columns, "reason")


def judge_claims(tables: RetailTables) -> DataFrame:
    """Every raw claim row with the first rule it breaks in ``reason`` (null when accepted).

    A claim's sale is the current version of its sale_id.
    """
    claims = tables.warranty
    sales = latest_per_key(tables.store_sales, "sale_id", "loaded_at").select(
        F.col("sale_id").alias("_sale_key"), F.col("sale_date").alias("_sale_date"), F.lit(True).alias("_sale_ok"))
    judged = claims.join(sales, claims["sale_id"] == sales["_sale_key"], "left")
    rules = [
        ("missing_field", F.col("claim_date").isNull() | F.col("sale_id").isNull()),
        ("too_long", (F.length("claim_id") > ID_LIMIT) | (F.length("sale_id") > ID_LIMIT)),
        ("unknown_sale", F.col("_sale_ok").isNull()),
        ("claim_before_sale", F.col("claim_date") < F.col("_sale_date")),
    ]
    return judged.withColumn("reason", _first_reason(rules)).select(*claims.columns, "reason")


def split_and_write(judged: DataFrame, accepted_path: str, rejected_path: str) -> DataFrame:
    """Write accepted rows (reason dropped) and rejected rows (with reason); return the rejected ones.

    The judged rows are written once and both outputs are split from that copy.
    """
    spark = judged.sparkSession
    staged_path = f"{rejected_path.rstrip('/')}_staged"
    judged.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(accepted_path)
    staged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(rejected_path)
    return spark.read.parquet(rejected_path)


def quarantine_invalid_sales(tables: RetailTables, work_dir: str, cutoff: dt.date = DEFAULT_CUTOFF,
                             start: dt.date = SALES_START) -> DataFrame:
    """Split raw sales into the accepted sales table and the quarantine; return rejected rows."""
    return split_and_write(judge_sales(tables, cutoff, start), f"{work_dir}/sales_accepted",
                           f"{work_dir}/sales_quarantine")


def quarantine_invalid_claims(tables: RetailTables, work_dir: str) -> DataFrame:
    """Split raw claims into the accepted claims table and the quarantine; return rejected rows."""
    return split_and_write(judge_claims(tables), f"{work_dir}/claims_accepted", f"{work_dir}/claims_quarantine")


__all__ = ["load_retail_tables", "judge_sales", "judge_claims", "quarantine_invalid_sales",
           "quarantine_invalid_claims", "counts_frame", "SALES_RULES", "CLAIM_RULES"]
