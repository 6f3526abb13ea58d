"""The scheduled entry point: bring in feed rows, reload, audit, report, export.

Every step replaces its own outputs and the feed loads resume from their
checkpoints, so rerunning after a stop at any step gives the same final
outputs as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflife.operators.quality import data_quality_audit
from shelflife.plans.loading import load_retail_tables
from shelflife.plans.reports import (export_result_reports, product_lifecycle_report, sales_performance_report,
                                     warranty_risk_report)
from shelflife.sources.catalog import ensure_database, write_table
from shelflife.sources.tables import RetailTables, read_catalog_tables, read_tables
from shelflife.streaming.feeds import incremental_sales_load, incremental_warranty_load

STEPS = ("incremental_sales_load", "incremental_warranty_load", "load_retail_tables", "data_quality_audit",
         "sales_performance_report", "product_lifecycle_report", "warranty_risk_report", "export_result_reports")


def full_refresh(spark: SparkSession, raw_folder: str, state_dir: str, database: str = "retail_current",
                 reports_database: str = "retail_reports") -> DataFrame:
    """Run the eight steps in order; return (step_name, step_order, row_count).

    ``raw_folder`` holds the five raw tables; the sales and claim feeds are
    read from there as streams. ``state_dir`` must stay the same between runs:
    it keeps feed progress, the loaded tables and the exported reports.
    """
    state_dir = state_dir.rstrip("/")
    raw = read_tables(spark, raw_folder)
    counts = []
    sales = incremental_sales_load(spark, f"{raw_folder}/store_sales.parquet", f"{state_dir}/feeds/sales")
    counts.append(sales.count())
    claims = incremental_warranty_load(spark, f"{raw_folder}/warranty.parquet", f"{state_dir}/feeds/warranty")
    counts.append(claims.count())
    fed = RetailTables(category=raw.category, stores=raw.stores, products=raw.products, store_sales=sales,
                       warranty=claims)
    counts.append(load_retail_tables(fed, database, f"{state_dir}/load", merged=("store_sales",)).count())
    ensure_database(spark, reports_database)
    audit_rows = write_table(data_quality_audit(raw), reports_database, "data_quality_audit")
    counts.append(audit_rows)
    published = read_catalog_tables(spark, database, deduplicated=True)
    report_dir = f"{state_dir}/reports"
    counts.append(sales_performance_report(published, reports_database, report_dir).count())
    counts.append(product_lifecycle_report(published, reports_database, report_dir).count())
    counts.append(warranty_risk_report(published, reports_database, report_dir).count())
    counts.append(export_result_reports(published, f"{state_dir}/exports").count())
    rows = [(name, order, count) for order, (name, count) in enumerate(zip(STEPS, counts), start=1)]
    return spark.createDataFrame(rows, "step_name string, step_order int, row_count bigint")
