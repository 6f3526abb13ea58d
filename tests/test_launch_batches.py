"""Claim ratios of early and late batches, worked out by hand. All sales are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from shelflife.functions.rules import EARLY_COHORT, LATE_COHORT
from shelflife.operators.warranty import launch_batch_quality, launch_batch_summary
from shelflife.sources.tables import RetailTables, empty_tables

LAUNCH = dt.date(2021, 1, 1)


@pytest.fixture
def tables(spark):
    none = empty_tables(spark)
    products = [(f"P-{i}", name, "CAT-1", launch, Decimal(5)) for i, name, launch in ((1, "Lamp", LAUNCH), (2, "Lamp", LAUNCH), (3, "Clock", LAUNCH), (4, "Clock", None))]
    # (product, days from launch to sale, days from sale to each claim)
    sold = [(1, 0, [0, 400]), (2, 30, []), (1, 31, [5]), (1, 90, [5]), (2, 91, [7]), (1, -1, [9]), (3, 10, [-1]), (3, 500, []), (3, 501, [1]), (4, 1, [1])]
    sales, claims = [], []
    for n, (product, after, claimed) in enumerate(sold):
        day, loaded = LAUNCH + dt.timedelta(after), dt.datetime(2023, 1, 1)
        sales += [(f"S{n}", day, "ST-1", f"P-{product}", 1, loaded)] * 2  # every row was sent twice
        claims += [(f"C{n}-{i}", day + dt.timedelta(d), f"S{n}", "Paid Repaired", loaded) for i, d in enumerate(claimed)]
    frame = lambda rows, like: spark.createDataFrame(rows, like.schema)
    return RetailTables(none.category, none.stores, frame(products, none.products), frame(sales, none.store_sales), frame(claims, none.warranty))


def test_batches_count_claimed_sales_once_per_claim(tables):
    assert {tuple(r) for r in launch_batch_quality(tables).collect()} == {
        ("Lamp", EARLY_COHORT, 3, 2, Decimal("66.67")), ("Lamp", LATE_COHORT, 1, 1, Decimal("100.00")),
        ("Clock", EARLY_COHORT, 1, 0, Decimal("0.00")), ("Clock", LATE_COHORT, 2, 1, Decimal("50.00"))}


def test_the_summary_pools_all_products(tables):
    assert {tuple(r) for r in launch_batch_summary(tables).collect()} == {
        (EARLY_COHORT, 4, 2, Decimal("50.00")), (LATE_COHORT, 3, 2, Decimal("66.67"))}
