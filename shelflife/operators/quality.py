"""Data-quality audits and diagnostics.

The raw audits (row counts, keys, references, lengths, nulls) count every
row as received, repeats included, because they describe the feed. The
diagnostics (pre-launch sales, claims before sale, non-physical claims,
duplicate stores) look at current rows, as the analyses do.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife.functions.current import CurrentView
from shelflife.functions.dates import DEFAULT_CUTOFF, SALES_START, in_year
from shelflife.functions.ratios import money, money_percentage, percentage
from shelflife.functions.rules import NON_PHYSICAL, NOT_FREE, free_repair
from shelflife.operators.lifecycle import DEFAULT_YEAR, dated_sales
from shelflife.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_SCHEMAS, length_limit, string_columns
from shelflife.sources.tables import RetailTables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: RetailTables) -> DataFrame:
    """Rows in each of the five raw tables, as one row."""
    names = {"category": "total_category", "stores": "total_stores", "products": "total_products",
             "store_sales": "total_sales", "warranty": "total_warranty"}
    counts = [getattr(tables, t).agg(F.count(F.lit(1)).alias(alias)) for t, alias in names.items()]
    return reduce(lambda a, b: a.crossJoin(b), counts)


def primary_key_violations(tables: RetailTables) -> DataFrame:
    """Key values that are null or carried by more than one row, per table."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counts = getattr(tables, table).groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
                      .select(F.lit(table).alias("table_name"), "key_value", "row_count"))
    return _union_all(frames).orderBy("table_name", "key_value")


def foreign_key_orphans(tables: RetailTables) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row, per reference."""
    frames = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        child_df = getattr(tables, child)
        parent_keys = getattr(tables, parent).select(F.col(pk).alias(fk)).distinct()
        orphans = child_df.where(F.col(fk).isNotNull()).join(parent_keys, fk, "left_anti")
        frames.append(orphans.select(F.lit(f"{child}.{fk}").alias("relation"),
                                     F.col(PRIMARY_KEYS[child]).alias("child_key"),
                                     F.col(fk).alias("orphan_value")))
    return _union_all(frames)


def length_violations(tables: RetailTables) -> DataFrame:
    """Rows whose text is longer than its declared limit, per table and column.

    Length is in characters (code points). Each table is scanned once with
    one conditional count per text column.
    """
    frames = []
    for table in TABLE_SCHEMAS:
        columns = string_columns(table)
        counts = getattr(tables, table).agg(*[
            F.count_if(F.length(F.col(c)) > length_limit(c)).alias(c) for c in columns])
        stacked = counts.unpivot([], columns, "column_name", "row_count")
        frames.append(stacked.select(F.lit(table).alias("table_name"), "column_name", "row_count"))
    return _union_all(frames).where(F.col("row_count") > 0).orderBy("table_name", "column_name")


def duplicate_keys(tables: RetailTables) -> DataFrame:
    """Ids seen in more than one row of the sales, store and product tables."""
    frames = []
    for table in ("store_sales", "stores", "products"):
        key = PRIMARY_KEYS[table]
        counts = (getattr(tables, table).where(F.col(key).isNotNull())
                  .groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("duplicate_count")))
        frames.append(counts.where(F.col("duplicate_count") > 1)
                      .select(F.lit(table).alias("table_name"), "key_value", "duplicate_count"))
    return _union_all(frames).orderBy("table_name", "key_value")


def _null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Null counts per column in one pass; a row of nulls on an empty table."""
    return df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(alias)
                    for c, alias in columns.items()])


def missing_sales_fields(tables: RetailTables) -> DataFrame:
    """Sales rows missing a store, a product or a sale date."""
    return _null_counts(tables.store_sales, {"store_id": "missing_store", "product_id": "missing_product",
                                             "sale_date": "missing_sale_date"})


def missing_warranty_fields(tables: RetailTables) -> DataFrame:
    """Warranty rows missing a claim date or a sale id."""
    return _null_counts(tables.warranty, {"claim_date": "missing_claim_date", "sale_id": "missing_sale_id"})


def impossible_dates_audit(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                           start: dt.date = SALES_START) -> DataFrame:
    """Current rows with impossible or out-of-range dates, seven checks."""
    v = CurrentView(tables, cutoff, start)
    per_day = v.all_sales.groupBy("product_id", "sale_date").agg(F.count(F.lit(1)).alias("n"))
    sales = per_day.join(v.products.select("product_id", "launch_date"), "product_id", "left")
    claims = v.claims.join(v.claimed_sales(all_dates=True).select("sale_id", "sale_date"), "sale_id", "left")
    lo, hi = F.lit(start), F.lit(cutoff)

    def sales_if(test: Column) -> Column:
        return F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))

    s = sales.agg(sales_if(F.col("sale_date") < lo).alias("before_start"),
                  sales_if(F.col("sale_date") > hi).alias("after_cutoff"),
                  sales_if(F.col("sale_date") < F.col("launch_date")).alias("before_launch"))
    c = claims.agg(F.count_if(F.col("claim_date") < lo).alias("before_start"),
                   F.count_if(F.col("claim_date") > hi).alias("after_cutoff"),
                   F.count_if(F.col("claim_date") < F.col("sale_date")).alias("before_sale"))
    p = v.products.agg(F.count_if(F.col("launch_date") > hi).alias("after_cutoff"))
    frames = [
        s.unpivot([], ["before_start", "after_cutoff", "before_launch"], "check", "row_count")
         .withColumn("table_name", F.lit("store_sales")),
        c.unpivot([], ["before_start", "after_cutoff", "before_sale"], "check", "row_count")
         .withColumn("table_name", F.lit("warranty")),
        p.unpivot([], ["after_cutoff"], "check", "row_count").withColumn("table_name", F.lit("products")),
    ]
    return _union_all(frames).select("table_name", "check", F.col("row_count").cast("bigint"))


def repair_status_values(tables: RetailTables, not_free=NOT_FREE) -> DataFrame:
    """Each repair status as stored, its claim count, a normalised form and whether it is free."""
    v = CurrentView(tables)
    normalized = F.lower(F.regexp_replace(F.col("repair_status"), r"^\s+|\s+$", ""))
    return (v.claims.groupBy("repair_status").agg(F.count(F.lit(1)).alias("claim_count"))
            .select("repair_status", normalized.alias("normalized_status"), "claim_count",
                    free_repair(F.col("repair_status"), not_free).alias("is_free"))
            .orderBy(F.desc("claim_count"), "repair_status"))


def product_name_conflicts(tables: RetailTables) -> DataFrame:
    """Product names held by several product ids, with their launch dates and categories."""
    v = CurrentView(tables)
    return (v.products.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.countDistinct("launch_date").alias("launch_date_count"),
                 F.min("launch_date").alias("first_launch"), F.max("launch_date").alias("last_launch"),
                 F.countDistinct("category_id").alias("category_count"))
            .where(F.col("product_count") > 1)
            .orderBy("product_name"))


def prelaunch_sales_rate(tables: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF,
                         start: dt.date = SALES_START) -> DataFrame:
    """Share of all current sales made before their product's launch date."""
    v = CurrentView(tables, cutoff, start)
    joined = v.sales.join(v.products.select("product_id", "launch_date"), "product_id", "left")
    return (joined.agg(F.count_if(F.col("sale_date") < F.col("launch_date")).alias("invalid_sales_count"),
                       F.count(F.lit(1)).alias("total_sales_count"))
            .withColumn("pct_invalid", percentage(F.col("invalid_sales_count"), F.col("total_sales_count"))))


def prelaunch_sales_by_product(tables: RetailTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sales of one year made before the product's launch, per product name and launch date."""
    v = CurrentView(tables)
    dated = dated_sales(v.all_sales.where(in_year(F.col("sale_date"), year)))
    return (dated.join(v.products, "product_id")
            .where(F.col("launch_date") > F.col("sale_date"))
            .groupBy("product_name", "launch_date").agg(F.sum("sales_count").alias("invalid_sales"))
            .orderBy(F.desc("invalid_sales"), "product_name", "launch_date"))


def prelaunch_revenue_share(tables: RetailTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Share of one year's revenue from sales made before the product's launch."""
    v = CurrentView(tables)
    dated = dated_sales(v.all_sales.where(in_year(F.col("sale_date"), year)))
    revenue = F.col("units") * F.col("price")
    return (dated.join(v.products, "product_id")
            .agg(money(F.sum(F.when(F.col("launch_date") > F.col("sale_date"), revenue))).alias("invalid_revenue"),
                 money(F.sum(revenue)).alias("total_revenue"))
            .withColumn("pct_of_revenue", money_percentage(F.col("invalid_revenue"), F.col("total_revenue"))))


def claims_before_sale_rate(tables: RetailTables) -> DataFrame:
    """Share of all current claims dated before the sale they refer to."""
    v = CurrentView(tables)
    joined = v.claims.join(v.claimed_sales(all_dates=True).select("sale_id", "sale_date"), "sale_id", "left")
    return (joined.agg(F.count_if(F.col("claim_date") < F.col("sale_date")).alias("invalid_claims"),
                       F.count(F.lit(1)).alias("total_claims"))
            .withColumn("pct_invalid", percentage(F.col("invalid_claims"), F.col("total_claims"))))


def non_physical_claims(tables: RetailTables, non_physical=NON_PHYSICAL) -> DataFrame:
    """Claims filed against the listed non-physical categories, valid or not."""
    v = CurrentView(tables)
    categories = v.product_category("inner").where(F.col("category_name").isin(*non_physical))
    return (v.claims_with_sales(all_dates=True).join(categories.select("product_id", "category_name"),
                                                     "product_id")
            .groupBy("category_name").agg(F.count(F.lit(1)).alias("claim_count"))
            .orderBy(F.desc("claim_count"), "category_name"))


def duplicate_stores(tables: RetailTables) -> DataFrame:
    """Physical stores listed under several ids, with the ids joined in binary order."""
    v = CurrentView(tables)
    return (v.stores.groupBy("store_name", "city", "country")
            .agg(F.count(F.lit(1)).alias("occurrence"),
                 F.array_join(F.array_sort(F.collect_list("store_id")), ", ").alias("store_ids"))
            .where(F.col("occurrence") > 1)
            .orderBy("store_name", "city", "country"))


def store_identity_map(tables: RetailTables) -> DataFrame:
    """Every store id with the canonical id of its physical store."""
    v = CurrentView(tables)
    return (v.physical_stores
            .select("store_id", "canonical_store_id",
                    (F.col("store_id") == F.col("canonical_store_id")).alias("is_canonical"))
            .orderBy("store_id"))


def late_arrivals_by_day(tables: RetailTables) -> DataFrame:
    """Rows loaded per load day, how many arrived late (over a day after the sale) and the longest delay."""
    load_day = F.to_date(F.col("loaded_at"))
    delay = F.datediff(load_day, F.col("sale_date"))
    return (tables.store_sales.groupBy(load_day.alias("load_day"))
            .agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if(delay > 1).alias("late_rows"),
                 F.max(delay).alias("max_delay_days"))
            .orderBy("load_day"))


DATA_QUALITY_CHECKS = ("repeated_key", "missing_value", "orphan", "too_long", "date_order")


def _too_long(table: str) -> Column:
    return reduce(lambda a, b: a | b,
                  [F.coalesce(F.length(F.col(c)) > length_limit(c), F.lit(False)) for c in string_columns(table)])


def _parent_lookup(tables: RetailTables, parent: str, pk: str, sale_dates: DataFrame | None) -> DataFrame:
    """One row per non-null parent key: ``_pk``, ``_hit`` and the date the date-order check needs.

    Products carry their latest launch date (a sale is early when some copy of
    its product launched after it); sales carry their latest sale date (a
    claim is early when some version of its sale is dated after it).
    """
    if parent == "store_sales" and sale_dates is not None:
        return sale_dates
    df = getattr(tables, parent).where(F.col(pk).isNotNull())
    if parent == "products":
        return (df.groupBy(F.col(pk).alias("_pk")).agg(F.max("launch_date").alias("_parent_date"))
                .withColumn("_hit", F.lit(True)))
    return df.select(F.col(pk).alias("_pk")).distinct().withColumn("_hit", F.lit(True))


def _with_references(df: DataFrame, table: str, tables: RetailTables, fks: dict, sale_dates: DataFrame | None):
    """Left-join each parent lookup; return the rows, the orphan flag and the parent-date column of
    the date-order check (products for sales, sales for claims), if any."""
    orphan_flag = F.lit(False)
    parent_date = None
    for i, (fk, parent, pk) in enumerate(fks.get(table, [])):
        lookup = _parent_lookup(tables, parent, pk, sale_dates)
        renamed = lookup.select(*[F.col(c).alias(f"{c}{i}") for c in lookup.columns])
        df = df.join(renamed, F.col(fk) == F.col(f"_pk{i}"), "left")
        orphan_flag = orphan_flag | (F.col(fk).isNotNull() & F.col(f"_hit{i}").isNull())
        if "_parent_date" in lookup.columns:
            parent_date = F.col(f"_parent_date{i}")
    return df, orphan_flag, parent_date


def data_quality_audit(tables: RetailTables) -> DataFrame:
    """Rule violations per raw table and check (25 rows: five tables, five checks).

    repeated_key counts rows whose key occurs in more than one row;
    missing_value rows with a null outside the key; orphan rows with a
    non-null foreign key matching no parent row (once per row); too_long rows
    with text over its limit; date_order sales dated before their product's
    launch and claims dated before their sale. Checks that do not apply are 0.

    Each table's row checks are one pass summed without a shuffle (the parent
    lookups are small per-key aggregates). The claims' lookup into sales is a
    narrow per-sale aggregate (sale present, latest sale date), so the sales
    table is read once in full, once for two columns and once for its key.
    """
    fks = {}
    for child, fk, parent, pk in FOREIGN_KEYS:
        fks.setdefault(child, []).append((fk, parent, pk))
    sale_dates = (tables.store_sales.where(F.col("sale_id").isNotNull())
                  .groupBy(F.col("sale_id").alias("_pk")).agg(F.max("sale_date").alias("_parent_date"))
                  .withColumn("_hit", F.lit(True)))
    own_date = {"store_sales": "sale_date", "warranty": "claim_date"}
    checks = ["repeated_key", "missing_value", "orphan", "too_long", "date_order"]
    frames = []
    for table, schema in TABLE_SCHEMAS.items():
        df = getattr(tables, table)
        key = PRIMARY_KEYS[table]
        repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                    .agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated_key")))
        others = [f.name for f in schema.fields if f.name != key]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in others])
        rows, orphan_flag, parent_date = _with_references(df, table, tables, fks, sale_dates)
        early = F.col(own_date[table]) < parent_date if parent_date is not None else F.lit(False)
        per_row = rows.agg(F.count_if(any_null).alias("missing_value"), F.count_if(orphan_flag).alias("orphan"),
                           F.count_if(_too_long(table)).alias("too_long"),
                           F.count_if(F.coalesce(early, F.lit(False))).alias("date_order"))
        frames.append(repeated.crossJoin(per_row)
                      .select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in checks])
                      .unpivot([], checks, "check", "violations")
                      .select(F.lit(table).alias("table_name"), "check", "violations"))
    return _union_all(frames)


def table_schemas(frames: dict[str, DataFrame]) -> DataFrame:
    """How each stored table conforms to its declared schema, one row per declared column.

    ``frames`` holds the tables as stored (before casting to the declared
    types). Per column: declared and stored type (null when the column is
    missing), rows, nulls after the declared cast, stored values the cast
    turns into null, and the longest text. One aggregate pass per table.
    """
    out = []
    for table, schema in TABLE_SCHEMAS.items():
        df = frames[table]
        stored = {f.name: f.dataType for f in df.schema.fields}
        measures = [F.count(F.lit(1)).alias("row_count")]
        for f in schema.fields:
            raw = F.col(f.name) if f.name in stored else F.lit(None)
            cast = raw.try_cast(f.dataType)  # a plain cast would stop at the first bad value
            measures += [F.count_if(cast.isNull()).alias(f"{f.name}__nulls"),
                         F.count_if(raw.isNotNull() & cast.isNull()).alias(f"{f.name}__failures"),
                         (F.max(F.length(cast)) if isinstance(f.dataType, T.StringType)
                          else F.lit(None).cast("int")).alias(f"{f.name}__max_length")]
        columns = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("declared_type"),
                     F.lit(stored[f.name].simpleString() if f.name in stored else None).cast("string")
                     .alias("stored_type"),
                     F.col(f"{f.name}__nulls").alias("null_count"),
                     F.col(f"{f.name}__failures").alias("cast_failures"),
                     F.col(f"{f.name}__max_length").cast("int").alias("max_length"))
            for i, f in enumerate(schema.fields, start=1)])
        out.append(df.agg(*measures)
                   .select(F.lit(table).alias("table_name"), "row_count", F.inline(columns))
                   .select("table_name", "position", "column_name", "declared_type", "stored_type", "row_count",
                           "null_count", "cast_failures", "max_length"))
    return _union_all(out)
