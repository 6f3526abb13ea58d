"""Current rows: one row per key, as every analysis sees the feeds.

The sales feed re-sends rows (a batch read twice) and sends corrections (an
earlier sale_id again with a later ``loaded_at``). The current sale is the
version with the latest ``loaded_at``. Claims, stores and products repeat only
as identical copies, so one copy per key is kept.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START
from shelflife.sources.tables import RetailTables


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """One row per ``key`` (one column or several): the row with the greatest ``version``.

    Written as an aggregate (``max_by`` of each column by ``version``) so that
    Spark combines rows map-side before the shuffle: a key re-sent millions of
    times, even a third of the feed, shrinks to one row per input partition
    before it reaches a reducer. Unused columns drop out of the aggregate, so
    Catalyst still prunes them from the Parquet scan, and the result stays
    hash-partitioned by ``key`` for later joins on it. Rows equal in key and
    version are identical copies, so the columns always come from one row.
    """
    keys = [key] if isinstance(key, str) else key
    others = [c for c in df.columns if c not in (*keys, version)]
    return (df.groupBy(*keys)
            .agg(F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in others])
            .select(*df.columns))


def latest_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """``latest_per_key`` for jobs that write whole rows.

    The row is kept in one piece with its version once, not with one per
    column, so less is sorted and shuffled. All columns are read, whether used or not.
    """
    others = [c for c in df.columns if c not in (key, version)]
    return (df.groupBy(key).agg(F.max(version).alias(version), F.max_by(F.struct(*others), version).alias("_row"))
            .select(key, version, "_row.*").select(*df.columns))


def one_copy_per_row(df: DataFrame) -> DataFrame:
    """Drop identical copies (a hash aggregate with map-side pre-aggregation)."""
    return df.distinct()


def in_window(date_col: Column, start: dt.date, cutoff: dt.date) -> Column:
    """Dated inside [start, cutoff]; undated rows are kept (they are not out of range)."""
    return date_col.isNull() | ((date_col >= F.lit(start)) & (date_col <= F.lit(cutoff)))


class CurrentView:
    """The current rows of the five tables, with the observation window applied.

    ``sales`` holds every current sale inside the window [start, cutoff] plus
    undated ones; ``all_sales`` ignores the window. Claims on sales outside
    the window drop out when claims are joined to ``sales``. All members are
    lazy DataFrames; nothing runs until an action.
    """

    def __init__(self, tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                 start: dt.date = SALES_START):
        self.tables = tables
        self.cutoff = cutoff
        self.start = start

    @cached_property
    def all_sales(self) -> DataFrame:
        if self.tables.deduplicated:
            return self.tables.store_sales
        return latest_per_key(self.tables.store_sales, "sale_id", "loaded_at")

    @cached_property
    def sales(self) -> DataFrame:
        return self.all_sales.where(in_window(F.col("sale_date"), self.start, self.cutoff))

    @cached_property
    def claims(self) -> DataFrame:
        if self.tables.deduplicated:
            return self.tables.warranty
        return one_copy_per_row(self.tables.warranty)

    @cached_property
    def products(self) -> DataFrame:
        if self.tables.deduplicated:
            return self.tables.products
        return one_copy_per_row(self.tables.products)

    @cached_property
    def stores(self) -> DataFrame:
        if self.tables.deduplicated:
            return self.tables.stores
        return one_copy_per_row(self.tables.stores)

    @cached_property
    def category(self) -> DataFrame:
        return self.tables.category

    def sales_with(self, *dims: str, how: str = "inner", all_dates: bool = False) -> DataFrame:
        """Current sales joined to the named dimensions by exact id.

        ``dims`` may hold "products", "category" (implies products) and
        "stores". Dimension columns keep their names; the category join goes
        through the product's category_id.
        """
        df = self.all_sales if all_dates else self.sales
        wanted = set(dims)
        if "products" in wanted or "category" in wanted:
            df = df.join(self.products, "product_id", how)
        if "category" in wanted:
            df = df.join(self.category, "category_id", how)
        if "stores" in wanted:
            df = df.join(self.stores, "store_id", how)
        return df

    def product_category(self, how: str = "left") -> DataFrame:
        """Products with their category name."""
        return self.products.join(self.category, "category_id", how)

    def claims_with_sales(self, all_dates: bool = False) -> DataFrame:
        """Current claims joined to their current sale (claims with no sale drop out)."""
        s = self.claimed_sales(all_dates).select("sale_id", "sale_date", "store_id", "product_id", "quantity")
        c = self.claims.select("claim_id", "claim_date", "sale_id", "repair_status")
        return c.join(s, "sale_id", "inner")

    def claimed_sales(self, all_dates: bool = False) -> DataFrame:
        """Current sales that have a claim.

        They are few, so the feed is cut down to them before its latest
        versions are looked for.
        """
        sales = self.tables.store_sales
        if not self.tables.deduplicated:
            claimed = self.tables.warranty.select("sale_id").distinct()
            sales = latest_per_key(sales.join(claimed, "sale_id", "left_semi"), "sale_id", "loaded_at")
        return sales if all_dates else sales.where(in_window(F.col("sale_date"), self.start, self.cutoff))

    def sales_with_claim_days(self, claims: DataFrame | None = None) -> DataFrame:
        """Current sales, each once, with ``claim_days``: (claim_date, claims) for every day with claims on or after the sale.

        ``claims`` may narrow down which claims count. They are counted per day
        first, so a sale's list is never longer than the calendar. It is null
        for a sale without any claim.
        """
        per_day = ((self.claims if claims is None else claims).where("claim_date IS NOT NULL AND sale_id IS NOT NULL")
                   .groupBy("sale_id", "claim_date").agg(F.count(F.lit(1)).alias("claims")))
        per_sale = per_day.groupBy("sale_id").agg(F.collect_list(F.struct("claim_date", "claims")).alias("claim_days"))
        in_time = F.filter("claim_days", lambda day: day["claim_date"] >= F.col("sale_date"))
        return self.sales.join(per_sale, "sale_id", "left").withColumn("claim_days", in_time)

    @cached_property
    def physical_stores(self) -> DataFrame:
        """Stores with the id of their physical store: the smallest of those with equal name, city and country, nulls equal."""
        place = ["store_name", "city", "country"]
        first = self.stores.groupBy(*place).agg(F.min("store_id").alias("canonical_store_id")).alias("first")
        same = [F.col(f"id.{c}").eqNullSafe(F.col(f"first.{c}")) for c in place]
        return self.stores.alias("id").join(first, same).select("id.*", "canonical_store_id")


def current_tables(tables: RetailTables) -> RetailTables:
    """The current rows of every table as a bundle flagged as deduplicated."""
    v = CurrentView(tables)
    sales = tables.store_sales if tables.deduplicated else latest_rows(tables.store_sales, "sale_id", "loaded_at")
    return RetailTables(category=v.category, stores=v.stores, products=v.products, store_sales=sales,
                        warranty=v.claims, deduplicated=True)


def materialize_current(tables: RetailTables, folder: str) -> RetailTables:
    """Write the current rows once to ``folder`` and read them back.

    Several analyses run on the same input share one per-key reduction this
    way, and the written files cut the lineage, so a lost executor recomputes
    from them instead of from the raw feed.
    """
    spark = tables.category.sparkSession
    current = current_tables(tables)
    frames = {}
    for name, df in current.by_name().items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        frames[name] = spark.read.parquet(path)
    return RetailTables.from_dict(frames, deduplicated=True)
