"""Fact tables in the catalogue that join by sale without moving their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators.facts import sales_fact, warranty_fact
from shelflife.sources.catalog import ensure_database, write_bucketed
from shelflife.sources.tables import RetailTables


def publish_joinable_facts(tables: RetailTables, database: str, buckets: int | None = None) -> DataFrame:
    """Write ``fact_sales`` and ``fact_claims``, both bucketed and sorted by sale_id, in place of earlier ones.

    As both have the same buckets, a later join or count by sale_id reads them
    where they lie. ``buckets`` is the number of shuffle partitions by default;
    choose it so that one bucket of sales fits in a task. Returns each table's rows,
    and how many of them have their sale in the other table.
    """
    spark = tables.category.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = buckets or partitions
    ensure_database(spark, database)
    # the reduction to current sales has just partitioned them by sale_id
    in_place = buckets == partitions and not tables.deduplicated
    sales = write_bucketed(sales_fact(tables), database, "fact_sales", "sale_id", buckets, in_place)
    # claims look up the sales just written, which stay where they lie
    claims = write_bucketed(warranty_fact(tables, sales=sales), database, "fact_claims", "sale_id", buckets)
    facts = {"fact_sales": sales, "fact_claims": claims}
    per_sale = [df.groupBy("sale_id").agg(F.count("*").alias(name)) for name, df in facts.items()]
    both = per_sale[0].join(per_sale[1], "sale_id", "full")
    matched = F.col("fact_sales").isNotNull() & F.col("fact_claims").isNotNull()
    return both.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in facts],
                    *[F.coalesce(F.sum(F.when(matched, F.col(name))), F.lit(0)).alias(f"{name}_matched") for name in facts]).select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(name).alias("row_count"),
                                     F.col(f"{name}_matched").alias("matched_rows")) for name in facts])).alias("t")).select("t.*")
