"""Audits over small made-up tables with known faults."""

import dataclasses
import datetime as dt
import os

from conftest import data_dir
from shelflife.operators import quality
from shelflife.sources.schemas import TABLE_SCHEMAS
from shelflife.sources.tables import empty_tables, read_tables


def test_missing_fields_are_counted_per_column(spark):
    tables = read_tables(spark, data_dir("odd"))
    sales, claims = tables.store_sales.toPandas(), tables.warranty.toPandas()
    got = quality.missing_sales_fields(tables).first().asDict()
    assert sorted(got.values()) == sorted(int(sales[c].isna().sum()) for c in ("store_id", "product_id", "sale_date"))
    got = quality.missing_warranty_fields(tables).first().asDict()
    assert sorted(got.values()) == sorted(int(claims[c].isna().sum()) for c in ("claim_date", "sale_id"))


def test_schema_report_survives_and_shows_drift(spark):
    frames = {t: spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet")) for t in TABLE_SCHEMAS}
    frames["store_sales"] = spark.createDataFrame([("A", "n/a"), ("B", "3")], "sale_id string, quantity string")
    rows = {r.column_name: r for r in quality.table_schemas(frames).where("table_name = 'store_sales'").collect()}
    assert (rows["quantity"].stored_type, rows["quantity"].cast_failures) == ("string", 1)
    assert (rows["store_id"].stored_type, rows["store_id"].null_count) == (None, 2)


def test_names_shared_by_several_products_are_reported(spark):
    none = empty_tables(spark)
    early, late = dt.date(2020, 1, 1), dt.date(2022, 6, 1)
    rows = [("P-1", "Tab", "CAT-1", late, None), ("P-1", "Tab", "CAT-1", late, None), ("P-2", "Tab", "CAT-2", early, None), ("P-3", "Tab", None, None, None),
            ("P-4", "tab", "CAT-1", late, None), ("P-5", None, "CAT-1", late, None), ("P-6", None, "CAT-1", late, None)]
    tables = dataclasses.replace(none, products=spark.createDataFrame(rows, none.products.schema))
    got = [r.asDict() for r in quality.product_name_conflicts(tables).collect()]
    assert got == [{"product_name": "Tab", "product_count": 3, "launch_date_count": 2, "first_launch": early, "last_launch": late, "category_count": 2}]
