"""Misspelt store names against a comparison of all stores with each other. All stores are made up."""

import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelflife.operators.matching import misspelt_store_matches, similar_names
from shelflife.sources.tables import RetailTables, empty_tables, read_tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def compared(name):
    return "".join(c.lower() if c.isascii() else c for c in name.strip(" "))


def by_comparing_all(stores, most=2):
    """{(store_id, canonical_store_id, store_name, edits)}"""
    named = {s[0]: (s[1], compared(s[1]), s[2:]) for s in stores if s[1] is not None}
    group = {s: s for s in named}
    changed = True
    while changed:
        changed = False
        for a, (_, name, place) in named.items():
            for b, (_, other, there) in named.items():
                if place == there and group[b] < group[a] and edits(name, other) <= most:
                    group[a], changed = group[b], True
    sizes = list(group.values())
    return {(s, g, named[s][0], edits(named[s][1], named[g][1])) for s, g in group.items() if sizes.count(g) > 1}


def matches(spark, stores):
    tables = empty_tables(spark)
    frame = spark.createDataFrame(stores, tables.stores.schema)
    got = misspelt_store_matches(RetailTables(tables.category, frame, tables.products, tables.store_sales, tables.warranty)).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_from_comparing_all_stores(spark, seed):
    rng = random.Random(seed)
    names = ["Harbour Goods", "Électro Éclair", "No", "", "A", "Harbour Books", "Quay  Nine"]
    stores = []
    for i in range(90):
        name = list(rng.choice(names))
        for _ in range(rng.randrange(4)):
            name.insert(rng.randrange(len(name) + 1), rng.choice("aÉ "))
            name.pop(rng.randrange(len(name)))
        stores.append((f"ST-{i}", "".join(name), rng.choice(["Lyon", None]), rng.choice(["France", None])))
    stores += [("ST-X", None, "Lyon", "France"), stores[0], ("ST-Y", " HARBOUR goods ", "Lyon", "France"), ("ST-Z", "harbour GOODS", "Lyon", "France")]
    assert matches(spark, stores) == by_comparing_all(stores)


def test_a_chain_of_small_differences_is_one_group(spark):
    stores = [("S1", "Station", "Ulm", "Germany"), ("S2", "Stationen", "Ulm", "Germany"), ("S3", "Stationenen", "Ulm", "Germany"), ("S4", "Station", "Bonn", "Germany")]
    assert matches(spark, stores) == {("S1", "S1", "Station", 0), ("S2", "S1", "Stationen", 2), ("S3", "S1", "Stationenen", 4)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_stores(spark, scale):
    tables = read_tables(spark, data_dir(scale))
    stores = {tuple(r) for r in tables.stores.collect()}
    assert {tuple(r) for r in misspelt_store_matches(tables).collect()} == by_comparing_all(stores)


def test_only_names_that_share_a_part_are_compared(spark):
    names = spark.range(400).select(F.format_string("S%d", "id").alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("name"),
                                    F.lit("Ulm").alias("city"), F.lit("Germany").alias("country"))
    assert similar_names(names, 2).count() == 0
