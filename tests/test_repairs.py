"""Merged stores, recovered sales and range suggestions, on given tables and on small made-up ones."""

import dataclasses
import datetime as dt
from collections import defaultdict

import pytest

from comparison import spark_rows
from conftest import data_dir
from shelflife.functions.current import CurrentView
from shelflife.operators.assortment import assortment_suggestions
from shelflife.plans.loading import judge_sales
from shelflife.plans.repairs import merge_duplicate_stores, recover_quarantined_sales
from shelflife.sources.tables import empty_tables, read_tables

LOADED = dt.datetime(2023, 1, 2)


def made_up(spark, stores, products, sales):
    """Tables of made-up stores (id, name), product ids and sales (sale id, store id, product id, quantity)."""
    none = empty_tables(spark)
    return dataclasses.replace(
        none,
        stores=spark.createDataFrame([(i, name, None, "Peru") for i, name in stores], none.stores.schema),
        products=spark.createDataFrame([(i, i, None, None, None) for i in products], none.products.schema),
        store_sales=spark.createDataFrame([(s, dt.date(2023, 1, 1), st, p, q, LOADED) for s, st, p, q in sales], none.store_sales.schema))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_stores_need_no_second_merge(spark, tmp_path, scale):
    tables = read_tables(spark, data_dir(scale))
    first = {r.canonical_store_id: r for r in merge_duplicate_stores(tables, str(tmp_path / "a")).collect()}
    assert sum(r.merged_ids for r in first.values()) == tables.stores.select("store_id").distinct().count()
    merged = dataclasses.replace(tables, stores=spark.read.parquet(str(tmp_path / "a/stores.parquet")),
                                 store_sales=spark.read.parquet(str(tmp_path / "a/store_sales.parquet")))
    assert merged.store_sales.count() == tables.store_sales.select("sale_id").distinct().count()
    again = {r.canonical_store_id: r for r in merge_duplicate_stores(merged, str(tmp_path / "b")).collect()}
    assert again.keys() == first.keys()
    assert all((r.merged_ids, r.moved_sales, r.total_sales) == (1, 0, first[s].total_sales) for s, r in again.items())


def test_sales_move_to_the_smallest_id_of_their_store(spark, tmp_path):
    tables = made_up(spark, [("ST-2", "A"), ("ST-1", "A"), ("ST-3", "B")], [], [("a", "ST-2", None, 1), ("b", "ST-1", None, 1), ("c", "ST-9", None, 1), ("d", None, None, 1)])
    rows = merge_duplicate_stores(tables, str(tmp_path)).select("canonical_store_id", "merged_ids", "total_sales", "moved_sales")
    assert set(map(tuple, rows.collect())) == {("ST-1", 2, 2, 1), ("ST-3", 1, 0, 0)}
    written = spark.read.parquet(str(tmp_path / "store_sales.parquet"))
    assert {(r.sale_id, r.store_id) for r in written.collect()} == {("a", "ST-1"), ("b", "ST-1"), ("c", "ST-9"), ("d", None)}


def test_misspelt_ids_are_recovered_once(spark, tmp_path):
    tables = made_up(spark, [("ST-1", "A"), ("ST-2", "B"), ("st-2", "C")], ["P-1"], [
        ("good", "ST-1", "P-1", 1), ("case", "st-1 ", " p-1", 1), ("case", "st-1 ", " p-1", 1), ("two fit", "St-2", "P-1", 1),
        ("none fit", "ST-9", "P-1", 1), ("tab", "ST-1\t", "P-1", 1), ("also empty", "st-1", "P-1", 0), ("null", None, "p-1", 1)])
    for _ in range(2):
        got = recover_quarantined_sales(tables, str(tmp_path)).select("sale_id", "store_id", "product_id", "first_reason", "remaining_reason")
        assert sorted(map(tuple, got.collect()), key=str) == sorted([
            ("case", "ST-1", "P-1", "unknown_store", None), ("case", "ST-1", "P-1", "unknown_store", None),
            ("two fit", "St-2", "P-1", "unknown_store", "unknown_store"), ("none fit", "ST-9", "P-1", "unknown_store", "unknown_store"),
            ("tab", "ST-1\t", "P-1", "unknown_store", "unknown_store"), ("also empty", "ST-1", "P-1", "unknown_store", "bad_quantity"),
            ("null", None, "P-1", "missing_field", "missing_field")], key=str)
        assert sorted(r.sale_id for r in spark.read.parquet(str(tmp_path / "sales")).collect()) == ["case", "case", "good"]
        assert spark.read.parquet(str(tmp_path / "sales_quarantine")).count() == 5


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_rejected_sale_is_accounted_for(spark, tmp_path, scale):
    tables = read_tables(spark, data_dir(scale))
    rejected = judge_sales(tables).where("reason IS NOT NULL").select("sale_id", "loaded_at", "reason")
    assert spark_rows(recover_quarantined_sales(tables, str(tmp_path)).select("sale_id", "loaded_at", "first_reason")) == spark_rows(rejected)
    assert spark.read.parquet(str(tmp_path / "sales")).count() + spark.read.parquet(str(tmp_path / "sales_quarantine")).count() \
        == tables.store_sales.count()


def test_suggestions_sell_better_than_other_candidates(spark):
    tables, as_of = read_tables(spark, data_dir("sf0.01")), dt.date(2024, 8, 12)
    store_of = {r.store_id: r.canonical_store_id for r in CurrentView(tables).physical_stores.collect()}
    known = {r.product_id for r in tables.products.collect()}
    sold, later = defaultdict(set), defaultdict(set)
    for r in CurrentView(tables).sales.where("sale_date IS NOT NULL").select("store_id", "product_id", "sale_date").collect():
        if r.store_id in store_of and r.product_id in known:
            age = (as_of - r.sale_date).days
            if 0 <= age < 365:
                sold[store_of[r.store_id]].add(r.product_id)
            elif -90 <= age < 0:
                later[store_of[r.store_id]].add(r.product_id)
    on_sale = set.union(*sold.values())
    suggested = defaultdict(list)
    for r in sorted(assortment_suggestions(tables, as_of, per_store=2).collect(), key=lambda r: r.rank):
        suggested[r.canonical_store_id].append(r)
    hits = others = n_hits = n_others = 0
    for store, own in sold.items():
        candidates, rows = on_sale - own, suggested[store]
        assert [r.rank for r in rows] == list(range(1, min(2, len(candidates)) + 1))
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        chosen = {r.product_id for r in rows}
        assert chosen <= candidates and len(chosen) == len(rows)
        hits, n_hits = hits + len(chosen & later[store]), n_hits + len(chosen)
        others, n_others = others + len((candidates - chosen) & later[store]), n_others + len(candidates - chosen)
    print(hits, n_hits, others, n_others)
    assert not n_hits or not n_others or hits / n_hits >= others / n_others


def test_no_sales_give_no_suggestions(spark):
    assert assortment_suggestions(empty_tables(spark)).count() == 0
