"""CSV input and report output.

Reading binds columns by the declared schema, skips the header and fails on
malformed rows. Writing quotes every field, writes a header and ISO dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelflife.sources.schemas import TABLE_SCHEMAS
from shelflife.sources.tables import RetailTables, conform

# Marks a missing value in CSV text so that a quoted empty field stays an
# empty string instead of turning into null.
NULL_MARKER = "\\N"
# Load times are written with all six fraction digits so they read back unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def load_csv(spark: SparkSession, path: str, schema: T.StructType, date_format: str = "yyyy-MM-dd",
             null_value: str = NULL_MARKER) -> DataFrame:
    """Read comma-separated text with a header, typed by ``schema``; malformed rows fail the job."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("mode", "FAILFAST").option("dateFormat", date_format)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("nullValue", null_value).csv(path))


def load_csv_tables(spark: SparkSession, folder: str, **options) -> RetailTables:
    """Read ``{folder}/{table}.csv`` for the five tables with their declared schemas."""
    folder = folder.rstrip("/")
    return RetailTables.from_dict({name: conform(load_csv(spark, f"{folder}/{name}.csv", schema, **options), schema)
                                   for name, schema in TABLE_SCHEMAS.items()})


def export_csv(df: DataFrame, path: str) -> None:
    """Write a report as CSV: header row, every field quoted, ISO dates, replacing earlier output.

    Sorted rows keep their order over the part files, taken by name; a small
    report is one file.
    """
    # The CSV writer trims surrounding spaces unless told not to; text is written as stored.
    (df.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("nullValue", NULL_MARKER).csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a report written by ``export_csv``."""
    return load_csv(spark, path, schema)


def export_tables_csv(tables: RetailTables, folder: str) -> DataFrame:
    """Write the five tables as received to ``{folder}/{table}.csv``, the layout ``load_csv_tables`` reads.

    Tables are written by every task in parallel (one file per partition),
    since the sales table is far too large to gather into one file. Returns
    (table_name, row_count) counted from the files read back.
    """
    folder = folder.rstrip("/")
    spark = tables.category.sparkSession
    counts = []
    for name, df in tables.by_name().items():
        path = f"{folder}/{name}.csv"
        export_csv(df, path)
        counts.append((name, load_csv(spark, path, TABLE_SCHEMAS[name]).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
