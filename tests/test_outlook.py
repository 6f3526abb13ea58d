"""Claim time factors against the likelihood's own conditions, and forecasts that must add up and beat last year's month."""

import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from shelflife.operators.claim_times import claim_time_factors, observed_times
from shelflife.plans import jobs
from shelflife.sources.tables import empty_tables, read_tables


def test_no_change_of_any_claim_time_factor_would_fit_better(spark):
    tables = read_tables(spark, data_dir("sf0.01"))
    found = {(r.factor, r.level): r.estimate for r in claim_time_factors(tables).collect()}
    times = observed_times(tables).toPandas()
    times = times[[("category", c) in found and ("country", p) in found for c, p in zip(times.category_name, times.country, strict=True)]]
    k, doubled = found["shape", "all"], found["price", "doubled"]
    stretch = (np.log([found["category", c] for c in times.category_name]) + np.log([found["country", c] for c in times.country])
               + math.log2(doubled) * times.log_price)
    z = k * (np.log(times.time) - stretch)
    risk = np.exp(z) * times.claimed.sum() / np.exp(z).sum()  # the intercept makes expected and actual claims equal
    z = np.log(risk)
    for factor, column in (("category", "category_name"), ("country", "country")):
        for level in {level for f, level in found if f == factor}:
            here = times[column] == level
            assert risk[here].sum() == pytest.approx(times.claimed[here].sum(), rel=1e-3), level
    assert (risk * times.log_price).sum() == pytest.approx((times.claimed * times.log_price).sum(), rel=1e-4)
    assert (risk * z - times.claimed * z).sum() == pytest.approx(times.claimed.sum(), rel=1e-3)
    for factor, column in (("category", "category_name"), ("country", "country")):
        assert found[factor, min(times[column].unique(), key=lambda v: (-(times[column] == v).sum(), v))] == 1


def test_without_sales_there_are_no_factors(spark):
    assert claim_time_factors(empty_tables(spark)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_add_up_and_beat_the_same_month_of_last_year(spark, scale):
    rows = jobs.reconciled_units_forecast(spark, data_dir(scale)).collect()
    sums = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.category_name and r.country:
            for key in ((r.category_name, None), (None, r.country), (None, None)):
                sums[(r.month, *key)][0] += r.forecast_units
                sums[(r.month, *key)][1] += r.actual_units or 0
    totals = {(r.month, r.category_name, r.country): r for r in rows if not (r.category_name and r.country)}
    assert totals.keys() == sums.keys() and len({r.month for r in rows}) == 6
    assert all(r.forecast_units == pytest.approx(sums[key][0]) and (r.actual_units is None or r.actual_units == sums[key][1]) for key, r in totals.items())
    assert min(r.forecast_units for r in rows) >= 0
    v = jobs.sales_fact_table(spark, data_dir(scale)).where("sale_date BETWEEN '2023-08-01' AND '2023-10-31'")
    last_year = {(r.sale_month, r.category_name, r.country): r.units or 0 for r in v.groupBy("sale_month", "category_name", "country").agg({"quantity": "sum"}).toDF("sale_month", "category_name", "country", "units").collect()}
    known = [r for r in rows if r.category_name and r.country and r.actual_units is not None]
    naive = sum(abs(last_year.get((r.month.month, r.category_name, r.country), 0) - r.actual_units) for r in known)
    assert sum(abs(r.forecast_units - r.actual_units) for r in known) < naive
