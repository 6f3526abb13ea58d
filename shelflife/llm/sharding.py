"""Contiguous shards of nearly equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in one of the shards: (id_col, size, text_crc32, shard, slot).

    size is the text's length in UTF-8 bytes plus one (a null text counts as
    empty, its checksum is that of no bytes). Documents are put in id order,
    rows without an id first, and the order is cut where the running size
    passes equal parts of the total; a document goes where its middle lies.
    slot numbers a shard's documents from 0. Only ids and sizes are shuffled.
    They are written once, in ranges of ids, to the shared folder: each range
    is summed on its own and then moved by the total of the ranges before it,
    so no task sees more than one range. Rows that repeat an id are kept, in
    the order of size and checksum. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ranged = (docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"))
              .repartitionByRange("id").withColumn("part", F.spark_partition_id()).checkpoint())
    # one row per range of ids: the only table that is summed in one task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    total = totals.agg(F.sum("bytes")).first()[0] or 1
    within = Window.partitionBy("part").orderBy("id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = ranged.join(F.broadcast(offsets), "part").select(
        "id", "size", "text_crc32", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.count("*").over(within) - 1).alias("place"))
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))  # one row per shard
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))
