"""Recalled batches against exact binomial chances, and the sales history over several loads."""

import dataclasses
import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from math import comb

import pytest

from comparison import spark_rows
from conftest import data_dir
from shelflife.plans.recalls import chance_of_failures, recall_candidates
from shelflife.plans.sales_history import extend_sales_history, sales_versions
from shelflife.sources.tables import empty_tables, read_tables


def exact_chance(failed, sales, rate):
    return float(sum(comb(sales, i) * rate ** i * (1 - rate) ** (sales - i) for i in range(failed, sales + 1)))


@pytest.mark.parametrize("sales", [1, 2, 7, 60])
@pytest.mark.parametrize("rate", [Fraction(0), Fraction(1, 50), Fraction(1, 2), Fraction(19, 20), Fraction(1)])
def test_chances_are_those_of_the_binomial_law(sales, rate):
    for failed in range(sales + 1):
        if rate or not failed:  # nothing fails at a rate of 0
            assert chance_of_failures(failed, sales, float(rate)) == pytest.approx(exact_chance(failed, sales, rate), rel=1e-9, abs=1e-15)


def test_chances_of_large_batches_add_up():
    # half a million of a million at a rate of one half: the tail is just over one half
    assert chance_of_failures(500_000, 1_000_000, 0.5) == pytest.approx(0.5004, abs=1e-4)
    assert chance_of_failures(900_000, 1_000_000, 0.5) == 0.0


def test_batches_and_call_back_list_match_plain_python(spark, tmp_path):
    tables = read_tables(spark, data_dir("odd"))
    got = {(r.product_id, r.sale_month): r for r in recall_candidates(tables, str(tmp_path)).collect()}
    names = {r.category_id: r.category_name for r in tables.category.collect()}
    goods = {r.product_id: names[r.category_id] for r in tables.products.collect()
             if names.get(r.category_id) not in (None, "Subscription Service", "Streaming Device")}
    latest = {}
    for r in tables.store_sales.collect():
        if r.sale_id not in latest or r.loaded_at > latest[r.sale_id].loaded_at:
            latest[r.sale_id] = r
    claims = defaultdict(list)
    for c in tables.warranty.where("claim_date IS NOT NULL").collect():
        claims[c.sale_id].append(c.claim_date)
    batches, failures = Counter(), Counter()
    for s in latest.values():
        if s.sale_date and dt.date(2020, 1, 1) <= s.sale_date <= dt.date(2024, 5, 16) and s.product_id in goods:
            batch = (s.product_id, s.sale_date.replace(day=1))
            batches[batch] += 1
            failures[batch] += any(0 <= (day - s.sale_date).days <= 180 for day in claims[s.sale_id])
    assert {b: (r.sales_count, r.failed_sales) for b, r in got.items()} == {b: (n, failures[b]) for b, n in batches.items()}
    for (product, _), r in got.items():
        alike = [b for b in batches if goods[b[0]] == goods[product]]
        rate = Fraction(sum(failures[b] for b in alike), sum(batches[b] for b in alike))
        assert r.base_rate == pytest.approx(float(rate))
        assert r.chance == pytest.approx(exact_chance(r.failed_sales, r.sales_count, rate), rel=1e-9)
        assert r.recall == (r.chance * len(batches) < 0.05)


def test_only_the_unfailed_goods_of_a_bad_batch_are_called_back(spark, tmp_path):
    none, loaded = empty_tables(spark), dt.datetime(2023, 6, 1)
    sales = [(f"{p}{i}", dt.date(2022, 3 + (p == "bad"), 5), "s", p, 1, loaded) for p in ("bad", "good") for i in range(40)]
    claims = [(f"c{i}", dt.date(2022, 5, 1), f"bad{i}", "Pending", loaded) for i in range(25)]
    claims.append(("late", dt.date(2022, 12, 1), "bad30", "Pending", loaded))  # no failure within 180 days
    by_name = {"claim_id": 0, "claim_date": 1, "sale_id": 2, "repair_status": 3, "loaded_at": 4}
    tables = dataclasses.replace(
        none, category=spark.createDataFrame([("k", "Phones")], none.category.schema),
        products=spark.createDataFrame([{"product_id": p, "category_id": "k"} for p in ("bad", "good")], none.products.schema),
        store_sales=spark.createDataFrame(sales, none.store_sales.schema),
        warranty=spark.createDataFrame([tuple(c[by_name[f]] for f in none.warranty.columns) for c in claims], none.warranty.schema))
    assert {r.product_id: r.recall for r in recall_candidates(tables, str(tmp_path / "run")).collect()} == {"bad": True, "good": False}
    listed = spark.read.parquet(str(tmp_path / "run/call_back"))
    assert spark_rows(listed) == Counter((f"bad{i}", "s", "bad") for i in range(25, 40))
    assert recall_candidates(none, str(tmp_path / "empty")).isEmpty()


def test_loads_in_parts_give_the_history_of_the_whole_feed(spark, tmp_path):
    feed = read_tables(spark, data_dir("odd")).store_sales
    extend_sales_history(feed, str(tmp_path / "whole"))
    whole = spark_rows(sales_versions(spark, str(tmp_path / "whole")))
    middle = sorted(r.loaded_at for r in feed.select("loaded_at").collect())[feed.count() // 2]
    parts = str(tmp_path / "parts")
    extend_sales_history(feed.where(feed.loaded_at <= middle), parts)
    assert sum(spark_rows(sales_versions(spark, parts)).values()) < sum(whole.values())
    extend_sales_history(feed.where(feed.loaded_at > middle), parts)  # the new rows alone
    assert spark_rows(sales_versions(spark, parts)) == whole
    extend_sales_history(feed, parts)  # all rows once more
    assert spark_rows(sales_versions(spark, parts)) == whole


def test_nulls_returns_to_old_values_and_repeats_in_the_history(spark, tmp_path):
    day, schema = dt.date(2023, 1, 1), empty_tables(spark).store_sales.schema

    def rows(*versions):
        return spark.createDataFrame([("a", day, store, "p", n, dt.datetime(2023, 2, at)) for at, store, n in versions], schema)

    path = str(tmp_path / "h")
    extend_sales_history(rows((1, None, 1), (1, None, 1), (2, None, 1), (3, "s", 1)), path)
    extend_sales_history(rows((4, "s", 1), (5, None, 2)), path)
    got = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.changed_columns)
           for r in sales_versions(spark, path).orderBy("version").collect()]
    assert got == [(1, 1, 3, []), (2, 3, 5, ["store_id"]), (3, 5, None, ["store_id", "quantity"])]
