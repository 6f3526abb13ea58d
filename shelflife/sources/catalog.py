"""Publishing tables into a catalog database."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelflife.sources.schemas import TABLE_SCHEMAS
from shelflife.sources.tables import RetailTables


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent, at the given location or in a folder of its own in the warehouse.

    Without a lasting catalog, files of an earlier session may lie under the
    plain name; a new folder leaves them alone.
    """
    location = location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}-{uuid.uuid4().hex[:12]}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def write_table(df: DataFrame, database: str, name: str, partition_by: list[str] | None = None) -> int:
    """Replace a managed table with ``df`` and return its row count as written."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"`{database}`.`{name}`")
    return df.sparkSession.table(f"`{database}`.`{name}`").count()


def write_bucketed(df: DataFrame, database: str, name: str, key: str, buckets: int, in_place: bool = False) -> DataFrame:
    """Replace a table by ``df``, with one sorted file per bucket of the key, and read it back.

    ``in_place`` says that the rows are partitioned by the key already, into as many parts, and needn't be moved.
    """
    placed = df if in_place else df.repartition(buckets, key)
    (placed.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
     .saveAsTable(f"`{database}`.`{name}`"))
    return df.sparkSession.table(f"`{database}`.`{name}`")


def counts_frame(spark: SparkSession, name_column: str, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, f"{name_column} string, row_count bigint")


def publish_tables(tables: RetailTables, database: str = "retail", location: str | None = None) -> DataFrame:
    """Write the five tables unchanged (repeats included) as managed tables.

    Earlier contents are replaced. Returns one row per table with the number
    of rows written.
    """
    spark = tables.category.sparkSession
    ensure_database(spark, database, location)
    counts = [(name, write_table(df, database, name)) for name, df in tables.by_name().items()]
    return counts_frame(spark, "table_name", counts)


__all__ = ["ensure_database", "write_table", "write_bucketed", "counts_frame", "publish_tables", "TABLE_SCHEMAS"]
