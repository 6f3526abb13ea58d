"""How much data the heavy steps move, read from their plans. All rows are made up for the tests."""

import datetime as dt
import re
from dataclasses import replace

import pytest

from shelflife.functions.current import current_tables
from shelflife.operators import lifecycle, models, warranty
from shelflife.plans.loading import load_retail_tables
from shelflife.sources.schemas import PRODUCTS, STORE_SALES, WARRANTY
from shelflife.sources.tables import empty_tables, read_catalog_tables
from shelflife.streaming import state


@pytest.fixture
def large_tables(spark):
    """Plan as for tables that are too large to be sent around unasked."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_rates_go_to_the_sales_and_not_the_sales_to_them(spark, large_tables):
    sales = spark.createDataFrame([("A", "P-1", 1.0), ("B", "P-1", 0.0), ("C", "P-2", 0.0)], "sale_id string, product_id string, label double")
    rated = models._with_product_rate(sales, sales)
    assert "SortMergeJoin" not in plan(rated)
    rates = {r.sale_id: r.product_rate for r in rated.collect()}
    assert rates == pytest.approx({"A": (1 + 50 / 3) / 52, "B": (1 + 50 / 3) / 52, "C": (50 / 3) / 51})


def test_current_sales_are_kept_as_whole_rows(spark):
    early, late = dt.datetime(2023, 1, 2), dt.datetime(2023, 2, 2)
    rows = [("A", dt.date(2023, 1, 1), "ST-1", "P-1", 1, early), ("A", None, "ST-2", None, None, late), ("B", None, None, None, None, early)]
    tables = replace(empty_tables(spark), store_sales=spark.createDataFrame([*rows, rows[1]], STORE_SALES))
    sales = current_tables(tables).store_sales
    assert sorted(map(tuple, sales.collect())) == rows[1:]
    # one value for the whole row, in the partial and in the final step
    assert sales._jdf.queryExecution().sparkPlan().toString().count("max_by(") == 2


def test_claims_find_merged_sales_where_they_are_published(spark, large_tables, tmp_path):
    day, loaded = dt.date(2023, 1, 1), dt.datetime(2023, 1, 2)
    tables = empty_tables(spark)
    sales = [("A", day, None, None, 1, loaded), ("B", day, "ST-unknown", None, 1, loaded), ("C", None, None, None, 2, loaded)]
    tables = replace(tables, store_sales=spark.createDataFrame(sales, STORE_SALES),
                     warranty=spark.createDataFrame([("CL-1", day, "A", None, loaded), ("CL-2", day, "B", None, loaded)], WARRANTY))
    counts = {r.table_name: tuple(r)[1:] for r in load_retail_tables(tables, "published_by_sale", str(tmp_path), merged=("store_sales",)).collect()}
    assert counts["store_sales"] == (3, 0, 1, 2) and counts["warranty"] == (2, 0, 1, 1)
    published = read_catalog_tables(spark, "published_by_sale", deduplicated=True)
    claimed = published.store_sales.join(published.warranty, "sale_id")
    assert plan(claimed).count("Exchange hashpartitioning") == 1  # the claims
    assert [r.claim_id for r in claimed.collect()] == ["CL-1"]


def test_the_first_batch_goes_to_the_table_at_once(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(state, "remove_own_folder", lambda _, path: written.append(path))
    table = state.KeyedTable(spark, str(tmp_path / "sales"), "sale_id", "loaded_at", STORE_SALES, 2)
    early, late = [("A", None, None, None, n, dt.datetime(2023, n, 1)) for n in (1, 2)]
    table.merge(spark.createDataFrame([early, late], STORE_SALES), 0)
    assert not written and [tuple(r) for r in table.read().collect()] == [late]
    table.merge(spark.createDataFrame([early, late], STORE_SALES), 0)  # the same batch again, as after a stop
    assert [tuple(r) for r in table.read().collect()] == [late]


def test_sales_are_not_shuffled_by_product_and_day(spark):
    day, loaded = dt.date(2023, 1, 1), dt.datetime(2023, 1, 2)
    tables = replace(empty_tables(spark), deduplicated=True,
                     products=spark.createDataFrame([("P-1", "Old", "CAT-1", dt.date(2022, 1, 1), None), ("P-2", "New", "CAT-1", dt.date(2023, 2, 1), None)], PRODUCTS),
                     store_sales=spark.createDataFrame([("A", day, None, "P-1", 3, loaded), ("B", day, None, "P-1", 1, loaded), ("C", None, None, "P-1", 1, loaded)], STORE_SALES))
    changes = lifecycle.cannibalization(tables)
    assert not re.search(r"hashpartitioning\(product_id#\d+, sale_date", plan(changes))
    assert [(r.new_product_name, r.sales_before, r.sales_after) for r in changes.collect()] == [("New", 4, 0)]


@pytest.mark.parametrize("analysis", [lifecycle.cannibalization, warranty.launch_batch_quality])
def test_the_catalogue_goes_to_the_sales_and_not_the_sales_to_it(spark, large_tables, analysis):
    day, loaded = dt.date(2023, 1, 1), dt.datetime(2023, 1, 2)
    tables = replace(empty_tables(spark), deduplicated=True,
                     products=spark.createDataFrame([("P-1", "Old", "CAT-1", dt.date(2022, 1, 1), None), ("P-2", "New", "CAT-1", dt.date(2023, 2, 1), None)], PRODUCTS),
                     store_sales=spark.createDataFrame([("A", day, None, "P-1", 3, loaded), ("B", day, None, "P-unknown", 1, loaded)], STORE_SALES),
                     warranty=spark.createDataFrame([("CL-1", day, "A", None, loaded)], WARRANTY))
    result = analysis(tables)
    assert "hashpartitioning(product_id" not in plan(result)
    expected = {lifecycle.cannibalization: ("New", dt.date(2023, 2, 1), 3, 0), warranty.launch_batch_quality: ("Old", "After 3 Months", 1, 1)}
    assert [tuple(r)[:4] for r in result.collect()] == [expected[analysis]]
