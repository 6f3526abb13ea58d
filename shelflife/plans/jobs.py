"""Entry points taking (spark, folder): read the five tables from the folder, run one analysis.

Each returns the lazy result DataFrame with the default parameters; the
operators in ``shelflife.operators`` take the tables and parameters directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflife.operators import (approx, assortment, claim_times, drift, facts, lifecycle, matching, models, quality,
                                 reconciled_forecast, sales, timelines, warranty)
from shelflife.plans import loading, recalls, refresh, repairs, reports, sales_history
from shelflife.plans.fact_tables import publish_joinable_facts
from shelflife.session import new_run_dir, resumable_run_dir
from shelflife.sources.catalog import publish_tables as publish
from shelflife.sources.csv import export_tables_csv
from shelflife.sources.schemas import TABLE_SCHEMAS
from shelflife.sources.tables import read_tables
from shelflife.streaming import feeds
from shelflife.streaming.state import current_state


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_category(read_tables(spark, folder))


def category_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_growth(read_tables(spark, folder))


def category_growth_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_growth_by_country(read_tables(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_trend(read_tables(spark, folder))


def top_months_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_months_by_country(read_tables(spark, folder))


def declining_stores(spark: SparkSession, folder: str) -> DataFrame:
    return sales.declining_stores(read_tables(spark, folder))


def declining_store_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.declining_store_share(read_tables(spark, folder))


def premium_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.premium_share_by_country(read_tables(spark, folder))


def revenue_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_country_year(read_tables(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_rollup(read_tables(spark, folder))


def top_stores_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_stores_per_country(read_tables(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products_per_category(read_tables(spark, folder))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_category_revenue(read_tables(spark, folder))


def running_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.running_revenue_by_category(read_tables(spark, folder))


def store_monthly_units(spark: SparkSession, folder: str) -> DataFrame:
    return sales.store_monthly_units(read_tables(spark, folder))


def store_sales_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    return sales.store_sales_gap_days(read_tables(spark, folder))


def country_category_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.country_category_share(read_tables(spark, folder))


def store_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return sales.store_revenue_concentration(read_tables(spark, folder))


def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.like_for_like_growth(read_tables(spark, folder))


def restated_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.restated_monthly_revenue(read_tables(spark, folder))


def new_product_dependency(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.new_product_dependency(read_tables(spark, folder))


def new_vs_legacy_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.new_vs_legacy_revenue_by_year(read_tables(spark, folder))


def adoption_speed(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.adoption_speed(read_tables(spark, folder))


def adoption_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.adoption_summary(read_tables(spark, folder))


def cannibalization(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.cannibalization(read_tables(spark, folder))


def local_product_failures(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.local_product_failures(read_tables(spark, folder))


def prelaunch_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.prelaunch_sales_by_year(read_tables(spark, folder))


def product_lifetime_sales(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.product_lifetime_sales(read_tables(spark, folder))


def launch_month_units(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.launch_month_units(read_tables(spark, folder))


def product_peak_month_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.product_peak_month_by_country(read_tables(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_counts(read_tables(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(read_tables(spark, folder))


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_orphans(read_tables(spark, folder))


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.length_violations(read_tables(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(read_tables(spark, folder))


def missing_sales_fields(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_sales_fields(read_tables(spark, folder))


def missing_warranty_fields(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_warranty_fields(read_tables(spark, folder))


def impossible_dates_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.impossible_dates_audit(read_tables(spark, folder))


def repair_status_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repair_status_values(read_tables(spark, folder))


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_name_conflicts(read_tables(spark, folder))


def prelaunch_sales_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prelaunch_sales_rate(read_tables(spark, folder))


def prelaunch_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prelaunch_sales_by_product(read_tables(spark, folder))


def prelaunch_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prelaunch_revenue_share(read_tables(spark, folder))


def claims_before_sale_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.claims_before_sale_rate(read_tables(spark, folder))


def non_physical_claims(spark: SparkSession, folder: str) -> DataFrame:
    return quality.non_physical_claims(read_tables(spark, folder))


def duplicate_stores(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_stores(read_tables(spark, folder))


def store_identity_map(spark: SparkSession, folder: str) -> DataFrame:
    return quality.store_identity_map(read_tables(spark, folder))


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals_by_day(read_tables(spark, folder))


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_audit(read_tables(spark, folder))


def time_to_failure(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.time_to_failure(read_tables(spark, folder))


def store_claim_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.store_claim_ratio(read_tables(spark, folder))


def repair_cost_burden(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.repair_cost_burden(read_tables(spark, folder))


def warranty_cost_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.warranty_cost_by_country(read_tables(spark, folder))


def launch_batch_quality(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.launch_batch_quality(read_tables(spark, folder))


def launch_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.launch_batch_summary(read_tables(spark, folder))


def claim_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.claim_rate_by_product(read_tables(spark, folder))


def claim_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.claim_status_mix(read_tables(spark, folder))


def days_to_claim_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.days_to_claim_histogram(read_tables(spark, folder))


def invalid_claims_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.invalid_claims_by_store(read_tables(spark, folder))


def claims_per_sale_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.claims_per_sale_distribution(read_tables(spark, folder))


def store_claim_ratio_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.store_claim_ratio_by_year(read_tables(spark, folder))


def category_return_lag_trend(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.category_return_lag_trend(read_tables(spark, folder))


def claim_free_share(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.claim_free_share(read_tables(spark, folder))


def warranty_reserve(spark: SparkSession, folder: str) -> DataFrame:
    return warranty.warranty_reserve(read_tables(spark, folder))


def assortment_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return assortment.assortment_suggestions(read_tables(spark, folder))


def store_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    return assortment.store_stock_levels(read_tables(spark, folder))


def approx_distinct_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_products_per_store(read_tables(spark, folder))


def approx_days_to_claim_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_days_to_claim_quantiles(read_tables(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_products(read_tables(spark, folder))


def approx_store_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_store_revenue_quantiles(read_tables(spark, folder))


def stratified_sales_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_sales_sample(read_tables(spark, folder))


def goods_under_warranty(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.goods_under_warranty(read_tables(spark, folder))


def store_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.store_level_shifts(read_tables(spark, folder))


def launch_effect_on_older_products(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.launch_effect_on_older_products(read_tables(spark, folder))


def launch_uptake_order(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.launch_uptake_order(read_tables(spark, folder))


def feed_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return drift.feed_drift_report(read_tables(spark, folder))


def misspelt_store_matches(spark: SparkSession, folder: str) -> DataFrame:
    return matching.misspelt_store_matches(read_tables(spark, folder))


def claim_time_factors(spark: SparkSession, folder: str) -> DataFrame:
    return claim_times.claim_time_factors(read_tables(spark, folder))


def reconciled_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return reconciled_forecast.reconciled_units_forecast(read_tables(spark, folder))


def table_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored table's columns against the declared schema: types, nulls, failed casts, longest text."""
    stored = {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in TABLE_SCHEMAS}
    return quality.table_schemas(stored)


# Jobs that write: each run gets a fresh folder under the shared work folder
# (spark.checkpoint.dir) and returns what it wrote, read back.


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The five raw tables written unchanged into the ``retail`` database."""
    return publish(read_tables(spark, folder), "retail")


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The five tables as received, written as quoted CSV with headers; row counts read back."""
    return export_tables_csv(read_tables(spark, folder), f"{new_run_dir(spark, 'csv-export')}/tables")


def load_retail_tables(spark: SparkSession, folder: str) -> DataFrame:
    return loading.load_retail_tables(read_tables(spark, folder), "retail_current", new_run_dir(spark, "load"))


def joinable_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The sales and claim facts as two tables of the ``retail_facts`` database, bucketed alike by sale."""
    return publish_joinable_facts(read_tables(spark, folder), "retail_facts")


def quarantine_invalid_sales(spark: SparkSession, folder: str) -> DataFrame:
    return loading.quarantine_invalid_sales(read_tables(spark, folder), new_run_dir(spark, "sales-quarantine"))


def quarantine_invalid_claims(spark: SparkSession, folder: str) -> DataFrame:
    return loading.quarantine_invalid_claims(read_tables(spark, folder), new_run_dir(spark, "claims-quarantine"))


def merge_duplicate_stores(spark: SparkSession, folder: str) -> DataFrame:
    return repairs.merge_duplicate_stores(read_tables(spark, folder), new_run_dir(spark, "merged-stores"))


def recover_quarantined_sales(spark: SparkSession, folder: str) -> DataFrame:
    return repairs.recover_quarantined_sales(read_tables(spark, folder), new_run_dir(spark, "recovered-sales"))


def recall_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return recalls.recall_candidates(read_tables(spark, folder), new_run_dir(spark, "recalls"))


def sales_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales fact, written partitioned by sale year and read back."""
    path = f"{new_run_dir(spark, 'sales-fact')}/sales_fact"
    facts.sales_fact(read_tables(spark, folder)).write.mode("overwrite").partitionBy("sale_year").parquet(path)
    return spark.read.parquet(path).select(*facts.SALES_FACT_COLUMNS)


def warranty_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide claim fact, written and read back."""
    path = f"{new_run_dir(spark, 'warranty-fact')}/warranty_fact"
    facts.warranty_fact(read_tables(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*facts.WARRANTY_FACT_COLUMNS)


def sales_performance_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_performance_report(read_tables(spark, folder), "retail_reports",
                                            new_run_dir(spark, "sales-report"))


def product_lifecycle_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_lifecycle_report(read_tables(spark, folder), "retail_reports",
                                            new_run_dir(spark, "lifecycle-report"))


def warranty_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.warranty_risk_report(read_tables(spark, folder), "retail_reports",
                                        new_run_dir(spark, "warranty-report"))


def export_result_reports(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "export")
    return reports.export_result_reports(read_tables(spark, folder), f"{run}/reports", run)


# The jobs below follow feeds. They keep their progress in `state`, by default a folder per job and source
# under the shared work folder. A rerun reads only what has arrived since, or everything if a file was replaced.


def _progress(spark: SparkSession, job: str, folder: str, state: str | None, *tables: str) -> str:
    return current_state(spark, state or resumable_run_dir(spark, job, folder), *[f"{folder}/{table}.parquet" for table in tables])


def full_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return refresh.full_refresh(spark, folder, _progress(spark, "refresh", folder, state, "store_sales", "warranty"))


def incremental_sales_load(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feeds.incremental_sales_load(spark, f"{folder}/store_sales.parquet", _progress(spark, "sales-feed", folder, state, "store_sales"))


def incremental_warranty_load(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feeds.incremental_warranty_load(spark, f"{folder}/warranty.parquet", _progress(spark, "claim-feed", folder, state, "warranty"))


def streaming_first_seen_sales(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feeds.first_seen_sales(spark, f"{folder}/store_sales.parquet", _progress(spark, "first-seen", folder, state, "store_sales"))


def streaming_daily_revenue(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    tables = read_tables(spark, folder)
    return feeds.daily_revenue(spark, f"{folder}/store_sales.parquet", _progress(spark, "daily-revenue", folder, state, "store_sales", "products", "stores"),
                               tables.products, tables.stores)


def streaming_store_weekly_units(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feeds.store_weekly_units(spark, f"{folder}/store_sales.parquet", _progress(spark, "weekly-units", folder, state, "store_sales"))


def streaming_claim_spikes(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    tables = read_tables(spark, folder)
    return feeds.claim_spikes(spark, f"{folder}/warranty.parquet", _progress(spark, "claim-spikes", folder, state, "warranty", "store_sales"),
                              tables.store_sales)


def silent_store_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feeds.silent_store_alerts(spark, f"{folder}/store_sales.parquet",
                                     _progress(spark, "silent-stores", folder, state, "store_sales", "stores"), read_tables(spark, folder).stores)


def streaming_claim_sale_join(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feeds.claim_sale_join(spark, f"{folder}/store_sales.parquet", f"{folder}/warranty.parquet",
                                 _progress(spark, "claim-sale-join", folder, state, "store_sales", "warranty"))


def sales_version_history(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    path = _progress(spark, "sales-history", folder, state, "store_sales") + "/versions"
    sales_history.extend_sales_history(read_tables(spark, folder).store_sales, path)
    return sales_history.sales_versions(spark, path)


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.store_segments(read_tables(spark, folder))


def claim_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.claim_risk_model(read_tables(spark, folder))


def monthly_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.monthly_units_forecast(read_tables(spark, folder))


def store_sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return models.store_sales_anomalies(read_tables(spark, folder))
