"""Wide fact tables: every current sale or claim with its dimensions.

Both keep rows whose dimensions are missing (left joins), so they can feed
any later analysis. Writers partition the sales fact by sale year, which
lets year-bounded analyses prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.current import CurrentView, current_tables
from shelflife.functions.rules import NON_PHYSICAL
from shelflife.sources.tables import RetailTables

SALES_FACT_COLUMNS = ["sale_id", "sale_date", "sale_year", "sale_month", "store_id", "store_name", "city",
                      "country", "product_id", "product_name", "category_id", "category_name", "launch_date",
                      "quantity", "price", "revenue", "is_valid"]

WARRANTY_FACT_COLUMNS = ["claim_id", "claim_date", "sale_id", "repair_status", "sale_date", "store_id", "country",
                         "product_id", "product_name", "category_name", "price", "quantity", "days_to_claim",
                         "is_valid", "is_physical"]


def _described(v: CurrentView, sales: DataFrame) -> DataFrame:
    """Sales with their store, product and category.

    Stores and products are few beside the sales and are sent to them, so that the
    sales stay partitioned by sale_id as their reduction leaves them.
    """
    return (sales.drop("loaded_at").join(F.broadcast(v.stores), "store_id", "left")
            .join(F.broadcast(v.product_category()), "product_id", "left"))


def sales_fact(tables: RetailTables) -> DataFrame:
    """Each current sale with store, product, category, revenue and launch validity."""
    return (_described(CurrentView(tables), current_tables(tables).store_sales)
            .withColumn("sale_year", F.year("sale_date"))
            .withColumn("sale_month", F.month("sale_date"))
            .withColumn("revenue", F.col("quantity") * F.col("price"))
            .withColumn("is_valid", F.col("sale_date") >= F.col("launch_date"))
            .select(*SALES_FACT_COLUMNS))


def warranty_fact(tables: RetailTables, non_physical=NON_PHYSICAL, sales: DataFrame | None = None) -> DataFrame:
    """Each current claim with its sale, product, category and store, days to claim and flags.

    ``sales`` is the sales fact where it has been written already; without it
    the claimed sales are taken from the feed.
    """
    v = CurrentView(tables)
    sales = _described(v, v.claimed_sales(all_dates=True)) if sales is None else sales
    is_physical = F.when(F.col("category_name").isNotNull(), ~F.col("category_name").isin(*non_physical))
    return (v.claims.drop("loaded_at")
            .join(sales.select("sale_id", "sale_date", "store_id", "country", "product_id", "product_name", "category_name",
                               "price", "quantity"), "sale_id", "left")
            .withColumn("days_to_claim", F.datediff("claim_date", "sale_date"))
            .withColumn("is_valid", F.col("claim_date") >= F.col("sale_date"))
            .withColumn("is_physical", is_physical)
            .select(*WARRANTY_FACT_COLUMNS))
