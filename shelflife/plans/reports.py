"""End-to-end report runs: each answer written as a table, standing reports exported as CSV.

A report run materialises the current rows once and runs every question on
that copy, so the per-key reduction of the sales feed happens once per run
instead of once per question.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.current import materialize_current
from shelflife.operators import lifecycle, quality, sales, warranty
from shelflife.sources.catalog import counts_frame, ensure_database, write_table
from shelflife.sources.csv import export_csv
from shelflife.sources.tables import RetailTables

Analysis = Callable[[RetailTables], DataFrame]

SALES_PERFORMANCE: dict[str, Analysis] = {
    "revenue_by_category": sales.revenue_by_category,
    "category_growth": sales.category_growth,
    "monthly_trend": sales.monthly_trend,
    "top_months_by_country": sales.top_months_by_country,
    "declining_stores": sales.declining_stores,
    "declining_store_share": sales.declining_store_share,
    "premium_share_by_country": sales.premium_share_by_country,
}

# Diagnostics come first: they measure the anomalies the analyses then filter.
PRODUCT_LIFECYCLE: dict[str, Analysis] = {
    "prelaunch_sales_rate": quality.prelaunch_sales_rate,
    "prelaunch_sales_by_product": quality.prelaunch_sales_by_product,
    "prelaunch_revenue_share": quality.prelaunch_revenue_share,
    "new_product_dependency": lifecycle.new_product_dependency,
    "adoption_speed": lifecycle.adoption_speed,
    "adoption_summary": lifecycle.adoption_summary,
    "cannibalization": lifecycle.cannibalization,
    "local_product_failures": lifecycle.local_product_failures,
}

WARRANTY_RISK: dict[str, Analysis] = {
    "claims_before_sale_rate": quality.claims_before_sale_rate,
    "non_physical_claims": quality.non_physical_claims,
    "duplicate_stores": quality.duplicate_stores,
    "time_to_failure": warranty.time_to_failure,
    "store_claim_ratio": warranty.store_claim_ratio,
    "repair_cost_burden": warranty.repair_cost_burden,
    "launch_batch_quality": warranty.launch_batch_quality,
    "launch_batch_summary": warranty.launch_batch_summary,
}

# The standing CSV reports: file name, analysis, and the order rows are written in
# as (column, direction); descending puts nulls first and ascending last.
STANDING_REPORTS = [
    ("revenue_by_category", sales.revenue_by_category, [("total_revenue", "desc")]),
    ("monthly_trend_global", sales.monthly_trend, [("total_units_sold", "desc")]),
    ("declining_stores", sales.declining_stores, [("country", "asc"), ("city", "asc")]),
    ("product_cannibalization", lifecycle.cannibalization, [("cannibalization_percentage", "asc")]),
    ("launch_batch_quality", warranty.launch_batch_quality, [("product_name", "asc"), ("launch_cohort", "asc")]),
]


def _order(spec: list[tuple[str, str]]):
    return [F.desc_nulls_first(c) if d == "desc" else F.asc_nulls_last(c) for c, d in spec]


def run_report(tables: RetailTables, analyses: dict[str, Analysis], database: str, work_dir: str) -> DataFrame:
    """Run each analysis in order on one materialised copy of the current rows and
    replace the table named after it; return (output_name, row_count)."""
    spark = tables.category.sparkSession
    ensure_database(spark, database)
    current = tables if tables.deduplicated else materialize_current(tables, f"{work_dir}/current")
    counts = [(name, write_table(analysis(current), database, name)) for name, analysis in analyses.items()]
    return counts_frame(spark, "output_name", counts)


def sales_performance_report(tables: RetailTables, database: str, work_dir: str) -> DataFrame:
    return run_report(tables, SALES_PERFORMANCE, database, work_dir)


def product_lifecycle_report(tables: RetailTables, database: str, work_dir: str) -> DataFrame:
    return run_report(tables, PRODUCT_LIFECYCLE, database, work_dir)


def warranty_risk_report(tables: RetailTables, database: str, work_dir: str) -> DataFrame:
    return run_report(tables, WARRANTY_RISK, database, work_dir)


def export_result_reports(tables: RetailTables, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write the five standing reports as quoted CSV with headers, each in its order.

    Returns (report_name, row_count) with the number of data rows written,
    counted from the files read back.
    """
    spark = tables.category.sparkSession
    current = tables
    if not tables.deduplicated and work_dir:
        current = materialize_current(tables, f"{work_dir}/current")
    counts = []
    for name, analysis, order in STANDING_REPORTS:
        path = f"{folder.rstrip('/')}/{name}"
        export_csv(analysis(current).orderBy(*_order(order)), path)
        counts.append((name, spark.read.option("header", True).csv(path).count()))
    return counts_frame(spark, "report_name", counts)
