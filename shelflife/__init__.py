"""shelflife: retail sales, product lifecycle and warranty analytics on Spark.

Every analysis is a lazy DataFrame transformation over five tables (category,
stores, products, store_sales, warranty) built from Spark's built-in
operators, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans shuffles, and AQE re-plans joins and skewed partitions at run time.
"""

from shelflife.sources.tables import RetailTables, read_tables

__all__ = ["RetailTables", "read_tables"]
__version__ = "0.1.0"
