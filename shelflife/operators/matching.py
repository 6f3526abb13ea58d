"""Stores that are one store although their names are spelt differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.components import connected_components
from shelflife.functions.current import CurrentView
from shelflife.sources.tables import RetailTables

PLACE = ("city", "country")


def _compared(name: str) -> Column:
    """The name without outer spaces and with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(F.col(name), F.lit(" ")), upper, upper.lower())


def _part(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Where the i-th of equal parts of a text begins (from 0), and its length."""
    sizes = [F.floor((length + j) / parts).cast("int") for j in range(i + 1)]
    return sum(sizes[:-1], F.lit(0)), sizes[-1]


def similar_names(names: DataFrame, max_edits: int) -> DataFrame:
    """Pairs (a, b) of ids in (id, name, city, country) whose places are equal and names at most max_edits apart.

    If a name is cut into one part more than edits are allowed, one of the parts
    is untouched in the other name and has moved by at most as many characters.
    So only names that share such a part are compared.
    """
    parts = max_edits + 1
    size = F.length("name")

    def key(length: Column, i: int, start: Column) -> Column:
        return F.struct(length.alias("length"), F.lit(i).alias("i"), F.substring("name", start + 1, _part(length, i, parts)[1]).alias("part"))

    own = F.array(*[key(size, i, _part(size, i, parts)[0]) for i in range(parts)])
    looked_up = F.array_distinct(F.filter(F.array(*[
        F.when((size >= less) & (start >= 0), key(size - less, i, start)) for less in range(parts) for i in range(parts)
        for moved in range(-max_edits, max_edits + 1) for start in [_part(size - less, i, parts)[0] + moved]]), F.isnotnull))
    a = names.select("*", F.explode(looked_up).alias("key")).alias("a")
    b = names.select("*", F.explode(own).alias("key")).alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in PLACE]
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.id") != F.col("b.id")) & (F.levenshtein("a.name", "b.name", max_edits) >= 0)
    return a.join(b, [*same, near]).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def misspelt_store_matches(tables: RetailTables, max_edits: int = 2) -> DataFrame:
    """Store ids whose names in one city differ by few edits, with the smallest id of each group.

    Ids are linked directly or through others, so ``edits``, the distance to the
    name of the group's smallest id, can exceed ``max_edits``. Upper and lower case
    of A-Z and outer spaces don't count. Stores without a name are left out.
    """
    stores = CurrentView(tables).stores.where("store_name IS NOT NULL").select("store_id", "store_name", *PLACE, _compared("store_name").alias("name"))
    names = stores.groupBy("name", *PLACE).agg(F.min("store_id").alias("id"), F.count("*").alias("ids"))
    roots = connected_components(similar_names(names, max_edits), "a", "b")
    groups = (names.join(roots, F.col("id") == F.col("node"), "left")
              .select("name", *PLACE, "ids", F.coalesce("root", "id").alias("canonical_store_id"), F.col("root").isNotNull().alias("linked")))
    shared = groups.where("linked OR ids > 1").alias("g")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ("name", *PLACE)]
    first = stores.select(F.col("store_id").alias("canonical_store_id"), F.col("name").alias("canonical_name"))
    return (stores.alias("s").join(shared, same).select("s.store_id", "s.store_name", "s.name", "canonical_store_id").join(first, "canonical_store_id")
            .select("store_id", "canonical_store_id", "store_name", F.levenshtein("name", "canonical_name").alias("edits")))
