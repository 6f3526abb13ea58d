"""The five retail tables as one immutable bundle of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife.sources.schemas import TABLE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RetailTables:
    """Raw tables exactly as the loading job receives them (nothing cleaned)."""

    category: DataFrame
    stores: DataFrame
    products: DataFrame
    store_sales: DataFrame
    warranty: DataFrame
    # True when every key already has exactly one current row (published or
    # materialised current tables), so analyses skip the per-key reduction.
    deduplicated: bool = False

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}

    @classmethod
    def from_dict(cls, frames: dict[str, DataFrame], deduplicated: bool = False) -> "RetailTables":
        return cls(**{name: conform(frames[name], TABLE_SCHEMAS[name]) for name in TABLE_SCHEMAS},
                   deduplicated=deduplicated)


def read_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> RetailTables:
    """Read ``{folder}/{table}.{fmt}`` for the five tables with their declared types."""
    folder = folder.rstrip("/")
    frames = {name: spark.read.format(fmt).load(f"{folder}/{name}.{fmt}") for name in TABLE_SCHEMAS}
    return RetailTables.from_dict(frames)


def read_catalog_tables(spark: SparkSession, database: str, deduplicated: bool = False) -> RetailTables:
    """Read the five tables published in a catalog database."""
    return RetailTables.from_dict({name: spark.table(f"{database}.{name}") for name in TABLE_SCHEMAS},
                                  deduplicated)


def empty_tables(spark: SparkSession) -> RetailTables:
    return RetailTables(**{name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()})
