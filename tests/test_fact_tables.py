"""Bucketed fact tables: joined without a shuffle, replaced as a whole."""

from conftest import data_dir
from shelflife.operators.facts import sales_fact, warranty_fact
from shelflife.plans.fact_tables import publish_joinable_facts
from shelflife.sources.tables import RetailTables, read_tables


def test_a_join_by_sale_moves_neither_table(spark):
    tables = read_tables(spark, data_dir("odd"))
    counts = {r.table_name: r.row_count for r in publish_joinable_facts(tables, "facts_for_joins", 3).collect()}
    sales, claims = spark.table("facts_for_joins.fact_sales"), spark.table("facts_for_joins.fact_claims")
    for written, fact in ((sales, sales_fact(tables)), (claims, warranty_fact(tables))):
        assert written.columns == fact.columns
        assert written.exceptAll(fact).isEmpty() and fact.exceptAll(written).isEmpty()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both were large
    try:
        plan = claims.join(sales, "sale_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    fewer = RetailTables(tables.category, tables.stores, tables.products, tables.store_sales.where("sale_id < 'KQ-3'"), tables.warranty)
    again = {r.table_name: r.row_count for r in publish_joinable_facts(fewer, "facts_for_joins", 3).collect()}
    assert again["fact_sales"] == spark.table("facts_for_joins.fact_sales").count() < counts["fact_sales"]
    assert again["fact_claims"] == counts["fact_claims"]
