"""Jobs whose answer is approximate, random, fitted or written: checked against
brute-force answers computed in DuckDB and numpy, error bounds, round trips,
repeat runs and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from comparison import TABLES, normalise, spark_rows
from conftest import data_dir
from shelflife.operators import reference_sql, warranty
from shelflife.plans import jobs, refresh
from shelflife.plans.reports import STANDING_REPORTS, export_result_reports
from shelflife.sources.csv import export_tables_csv, load_csv_tables, read_report_csv
from shelflife.sources.tables import read_catalog_tables, read_tables

# Current rows and the observation window, restated independently in SQL.
CURRENT = """
WITH cur_sales AS (
    SELECT sale_id, sale_date, store_id, product_id, quantity FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
win_sales AS (
    SELECT * FROM cur_sales WHERE sale_date IS NULL OR sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-11-12'
),
full_month_sales AS (SELECT * FROM win_sales WHERE sale_date < DATE '2024-11-01'),
cur_claims AS (SELECT DISTINCT claim_id, claim_date, sale_id, repair_status FROM warranty),
cur_products AS (SELECT DISTINCT * FROM products),
cur_stores AS (SELECT DISTINCT * FROM stores),
cur_category AS (SELECT DISTINCT * FROM category)
"""


def duck(folder: str, sql: str, with_current: bool = True) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql((CURRENT if with_current else "") + sql).fetchall()


def rank_bounds(values: list, estimate) -> tuple[int, int]:
    """How many values lie strictly below and at-or-below the estimate."""
    below = sum(1 for v in values if v < estimate)
    at_or_below = sum(1 for v in values if v <= estimate)
    return below, at_or_below


def assert_quantile(values: list, estimate, q: float, accuracy: int) -> None:
    n = len(values)
    target = math.ceil(q * n)
    slack = n / accuracy + 1
    below, at_or_below = rank_bounds(values, estimate)
    assert estimate in values, (estimate, q)
    assert below <= target + slack and at_or_below >= target - slack, (estimate, q, below, at_or_below, target)


# ---------------------------------------------------------------- approximate aggregates


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_products_within_error(spark, scale):
    folder = data_dir(scale)
    got = {r.store_id: (r.distinct_products_est, r.sales_count)
           for r in jobs.approx_distinct_products_per_store(spark, folder).collect()}
    exact = {s: (d, n) for s, d, n in duck(
        folder, "SELECT store_id, count(DISTINCT product_id), count(*) FROM win_sales GROUP BY 1")}
    assert got.keys() == exact.keys()
    for store, (distinct, count) in exact.items():
        estimate, sales_count = got[store]
        assert sales_count == count
        assert abs(estimate - distinct) <= max(1.0, 0.05 * distinct), (store, estimate, distinct)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_days_to_claim_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    days = defaultdict(list)
    for category, d in duck(folder, """
            SELECT c.category_name, datediff('day', s.sale_date, cl.claim_date)
            FROM cur_claims cl JOIN win_sales s USING (sale_id)
            JOIN cur_products p ON p.product_id = s.product_id
            JOIN cur_category c ON c.category_id = p.category_id
            WHERE cl.claim_date >= s.sale_date"""):
        days[category].append(d)
    rows = jobs.approx_days_to_claim_quantiles(spark, folder).collect()
    assert {r.category_name for r in rows} == set(days)
    for r in rows:
        values = days[r.category_name]
        assert r.claims_used == len(values)
        for q, estimate in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert_quantile(values, estimate, q, 10000)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_store_revenue_quartiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    revenue = defaultdict(list)
    for country, value in duck(folder, """
            , rev AS (SELECT s.store_id, SUM(s.quantity * p.price) AS revenue
                      FROM win_sales s JOIN cur_products p USING (product_id) GROUP BY 1)
            SELECT st.country, r.revenue FROM rev r JOIN cur_stores st USING (store_id)"""):
        revenue[country].append(value)
    rows = jobs.approx_store_revenue_quantiles(spark, folder).collect()
    assert {r.country for r in rows} == set(revenue)
    for r in rows:
        values = [v for v in revenue[r.country] if v is not None]
        assert r.store_count == len(revenue[r.country])
        for q, estimate in ((0.25, r.q1_revenue), (0.5, r.median_revenue), (0.75, r.q3_revenue)):
            if not values:
                assert estimate is None
            else:
                assert_quantile(values, estimate, q, 10000)


# ---------------------------------------------------------------- sampling


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stratified_sample_size_membership_and_repeatability(spark, scale):
    folder = data_dir(scale)
    population = {r[0]: r for r in duck(folder, """
        SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.quantity, st.country
        FROM win_sales s JOIN cur_stores st USING (store_id)""")}
    per_country = Counter(r[5] for r in population.values())
    first = jobs.stratified_sales_sample(spark, folder)
    assert first.columns == ["sale_id", "sale_date", "store_id", "product_id", "quantity", "country"]
    rows = [tuple(normalise(v) for v in r) for r in first.collect()]
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        assert r == tuple(normalise(v) for v in population[r[0]])
    sampled = Counter(r[5] for r in rows)
    for country, n in per_country.items():
        assert sampled[country] == math.ceil(n * 0.01), country
    again = {r.sale_id for r in jobs.stratified_sales_sample(spark, folder).select("sale_id").collect()}
    assert again == set(ids)


# ---------------------------------------------------------------- models


def _identity_map(folder: str) -> dict:
    return {r[0]: r[1] for r in duck(folder, reference_sql.statement("store_identity_map"), with_current=False)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_segments_cover_each_physical_store_once(spark, scale):
    folder = data_dir(scale)
    canonical = _identity_map(folder)
    units = defaultdict(lambda: np.zeros(12))
    for store_id, month, qty in duck(folder, """
            SELECT store_id, month(sale_date), SUM(quantity) FROM full_month_sales
            WHERE sale_date IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2"""):
        if store_id in canonical and qty is not None:
            units[canonical[store_id]][month - 1] += qty
    rows = jobs.store_segments(spark, folder).collect()
    ids = [r.canonical_store_id for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(units)
    for r in rows:
        assert 0 <= r.segment < 4
        profile = units[r.canonical_store_id]
        assert r.total_units == int(profile.sum())
        if profile.sum() > 0:
            assert r.peak_month == int(np.argmax(profile)) + 1
    again = {r.canonical_store_id: r.segment for r in jobs.store_segments(spark, folder).collect()}
    assert again == {r.canonical_store_id: r.segment for r in rows}


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Probability that a random positive outscores a random negative (ties count half)."""
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = scores[order]
    i = 0
    while i < len(scores):
        j = i
        while j + 1 < len(scores) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_claim_risk_model_labels_and_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    exact = {sale_id: claimed for sale_id, claimed in duck(folder, """
        SELECT s.sale_id,
               max(CASE WHEN cl.claim_date >= s.sale_date THEN 1 ELSE 0 END)
        FROM win_sales s
        JOIN cur_products p ON p.product_id = s.product_id
        JOIN cur_category c ON c.category_id = p.category_id
        JOIN cur_stores st ON st.store_id = s.store_id
        LEFT JOIN cur_claims cl ON cl.sale_id = s.sale_id
        WHERE s.sale_date IS NOT NULL
        GROUP BY 1""")}
    scored = jobs.claim_risk_model(spark, folder).select("sale_id", "sale_date", "claimed",
                                                         "claim_probability").toPandas()
    assert len(scored) == len(exact) and scored["sale_id"].is_unique
    assert dict(zip(scored["sale_id"], scored["claimed"])) == exact
    assert scored["claim_probability"].between(0.0, 1.0).all()
    # Held out: the model is fitted on sales before 2023-07-01 only; score the
    # later sales that still had a full year for their claims to arrive.
    held = scored[(scored["sale_date"] >= dt.date(2023, 7, 1)) & (scored["sale_date"] < dt.date(2023, 11, 12))]
    labels = held["claimed"].to_numpy()
    assert 0 < labels.sum() < len(labels)
    assert _auc(labels, held["claim_probability"].to_numpy()) > 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_forecast_matches_least_squares_with_seasonal_offsets(spark, scale):
    folder = data_dir(scale)
    history = defaultdict(dict)
    for category, year, month, units in duck(folder, """
            SELECT c.category_name, year(s.sale_date), month(s.sale_date), SUM(s.quantity)
            FROM full_month_sales s JOIN cur_products p USING (product_id)
            JOIN cur_category c ON c.category_id = p.category_id
            WHERE s.sale_date IS NOT NULL GROUP BY 1, 2, 3"""):
        history[category][(year, month)] = units
    want = {}
    for category, series in history.items():
        points = [(y * 12 + m, m, float(u)) for (y, m), u in series.items() if u is not None]
        t = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[2] for p in points], dtype=float)
        if len(points) > 1 and np.ptp(t) > 0:
            slope, intercept = np.polyfit(t, y, 1)
        else:
            slope, intercept = 0.0, float(y.mean()) if len(y) else 0.0
        residual = defaultdict(list)
        for (ti, mi, yi) in points:
            residual[mi].append(yi - (intercept + slope * ti))
        for step, (year, month) in enumerate([(2024, 11), (2024, 12), (2025, 1)]):
            seasonal = float(np.mean(residual[month])) if residual[month] else 0.0
            want[(category, dt.date(year, month, 1))] = max(0.0, intercept + slope * (year * 12 + month) + seasonal)
    got = {(r.category_name, r.month_start): r.forecast_units
           for r in jobs.monthly_units_forecast(spark, folder).collect()}
    assert set(got) == {k for k in want if history[k[0]]}
    for key, value in got.items():
        assert abs(value - want[key]) <= 0.05 + 1e-6 * abs(want[key]), (key, value, want[key])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_anomalies_match_leave_one_out_z_scores(spark, scale):
    folder = data_dir(scale)
    months = defaultdict(dict)
    for store_id, month_start, units in duck(folder, """
            SELECT store_id, date_trunc('month', sale_date)::DATE, SUM(quantity)::DOUBLE
            FROM full_month_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2"""):
        months[store_id][month_start] = units
    want = {}
    for store_id, series in months.items():
        if len(series) < 6:
            continue
        for month, units in series.items():
            others = [u for m, u in series.items() if m != month and u is not None]
            if units is None or len(others) < 2:
                continue
            spread = float(np.std(others, ddof=1))
            if spread <= 0:
                continue
            z = (units - float(np.mean(others))) / spread
            if abs(z) >= 3.0:
                want[(store_id, month)] = ("spike" if z > 0 else "drop", z)
    got = {(r.store_id, r.month_start): (r.direction, r.z_score)
           for r in jobs.store_sales_anomalies(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (direction, z) in got.items():
        assert direction == want[key][0]
        assert abs(z - want[key][1]) <= 0.006


# ---------------------------------------------------------------- report runs and exports


@pytest.mark.parametrize("report", ["sales_performance_report", "product_lifecycle_report",
                                    "warranty_risk_report"])
def test_report_tables_equal_their_analyses(spark, report):
    folder = data_dir("sf0.001")
    counts = {r.output_name: r.row_count for r in getattr(jobs, report)(spark, folder).collect()}
    assert counts
    for name, count in counts.items():
        stored = spark.table(f"retail_reports.{name}")
        assert stored.count() == count
        assert spark_rows(stored) == spark_rows(getattr(jobs, name)(spark, folder)), name


def test_exported_reports_round_trip_in_order(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="shelflife-export-")
    tables = read_tables(spark, folder)
    written = {r.report_name: r.row_count for r in export_result_reports(tables, out).collect()}
    assert set(written) == {name for name, _, _ in STANDING_REPORTS}
    for name, analysis, order in STANDING_REPORTS:
        expected = analysis(tables)
        back = read_report_csv(spark, os.path.join(out, name), expected.schema)
        assert back.count() == written[name]
        assert spark_rows(back) == spark_rows(expected), name
        rows = back.collect()
        column, direction = order[0]
        values = [r[column] for r in rows]
        present = [v for v in values if v is not None]
        if direction == "desc":
            assert values[:len(values) - len(present)] == [None] * (len(values) - len(present))
            assert present == sorted(present, reverse=True)
        else:
            assert values[len(present):] == [None] * (len(values) - len(present))
            assert present == sorted(present)
        with open(next(os.path.join(out, name, f) for f in sorted(os.listdir(os.path.join(out, name)))
                       if f.endswith(".csv"))) as fh:
            header = fh.readline().strip()
        assert header == ",".join(f'"{c}"' for c in expected.columns)


def test_full_refresh_rerun_gives_the_same_outputs(spark):
    folder = data_dir("sf0.001")
    state = tempfile.mkdtemp(prefix="shelflife-refresh-")
    first = {r.step_name: r.row_count for r in refresh.full_refresh(spark, folder, state).collect()}
    assert list(first) == list(refresh.STEPS)
    exported = {name: spark.read.option("header", True).csv(f"{state}/exports/{name}").collect()
                for name, _, _ in STANDING_REPORTS}
    second = {r.step_name: r.row_count for r in refresh.full_refresh(spark, folder, state).collect()}
    assert second == first
    for name in exported:
        assert spark.read.option("header", True).csv(f"{state}/exports/{name}").collect() == exported[name]
    loaded = spark.table("retail_current.store_sales")
    assert loaded.count() == loaded.select("sale_id").distinct().count()
    # Reports run on the loaded tables, where rows breaking a key, reference or
    # length rule are quarantined, not on the raw feed.
    published = read_catalog_tables(spark, "retail_current", deduplicated=True)
    reference = spark_rows(warranty.store_claim_ratio(published))
    assert spark_rows(spark.table("retail_reports.store_claim_ratio")) == reference


# ---------------------------------------------------------------- schemas and CSV round trip


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_table_schemas_counts_match_a_scan(spark, scale):
    folder = data_dir(scale)
    rows = jobs.table_schemas(spark, folder).collect()
    con = duckdb.connect()
    by_table = defaultdict(list)
    for r in rows:
        by_table[r.table_name].append(r)
    assert set(by_table) == set(TABLES)
    for table, columns in by_table.items():
        con.execute(f"CREATE OR REPLACE VIEW t AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        total = con.sql("SELECT count(*) FROM t").fetchall()[0][0]
        assert [c.position for c in sorted(columns, key=lambda c: c.position)] == list(range(1, len(columns) + 1))
        for c in columns:
            assert c.row_count == total
            assert c.stored_type == c.declared_type
            assert c.cast_failures == 0
            nulls = con.sql(f"SELECT count(*) FROM t WHERE {c.column_name} IS NULL").fetchall()[0][0]
            assert c.null_count == nulls, (table, c.column_name)
            if c.declared_type == "string":
                longest = con.sql(f"SELECT max(length({c.column_name})) FROM t").fetchall()[0][0]
                assert c.max_length == longest, (table, c.column_name)
            else:
                assert c.max_length is None


def test_table_csv_export_round_trips_every_table(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="shelflife-csv-")
    tables = read_tables(spark, folder)
    counts = {r.table_name: r.row_count for r in export_tables_csv(tables, out).collect()}
    back = load_csv_tables(spark, out)
    for name, original in tables.by_name().items():
        assert counts[name] == original.count()
        assert spark_rows(back.by_name()[name]) == spark_rows(original), name
