"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, root) per linked node; root is the smallest node it can reach.

    Every step rewires links towards smaller nodes until each component is a
    star around its smallest node, which takes a logarithmic number of steps.
    A step is two aggregates with map-side combining and a join, and is
    checkpointed to the shared folder, so no component is ever gathered in one
    task and a lost executor costs one step at most. Links with a null end and
    links from a node to itself are ignored; an empty table gives no rows.
    """
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .union(links.select("v", "v").distinct()))
        seen = state
        both = links.union(links.select("v", "u"))
        low = _smallest_neighbour(both).select("u", F.least("u", "low").alias("low"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _smallest_neighbour(larger)
        links = (larger.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low.select("u", "low")).distinct().checkpoint())
