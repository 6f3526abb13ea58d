"""Declared schemas, keys, references and length limits of the retail tables."""

from __future__ import annotations

from pyspark.sql import types as T

CATEGORY = T.StructType([
    T.StructField("category_id", T.StringType()),
    T.StructField("category_name", T.StringType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("launch_date", T.DateType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

STORE_SALES = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

WARRANTY = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("claim_date", T.DateType()),
    T.StructField("sale_id", T.StringType()),
    T.StructField("repair_status", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Table name -> declared schema, in load order (parents before children).
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "category": CATEGORY,
    "stores": STORES,
    "products": PRODUCTS,
    "store_sales": STORE_SALES,
    "warranty": WARRANTY,
}

# Each table's key is its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in TABLE_SCHEMAS.items()}

# (child table, foreign key column, parent table, parent key column)
FOREIGN_KEYS = [
    ("products", "category_id", "category", "category_id"),
    ("store_sales", "store_id", "stores", "store_id"),
    ("store_sales", "product_id", "products", "product_id"),
    ("warranty", "sale_id", "store_sales", "sale_id"),
]

# Declared character limits: ids 50, product names 255, other text 100.
ID_COLUMNS = {"category_id", "store_id", "product_id", "sale_id", "claim_id"}
ID_LIMIT = 50
PRODUCT_NAME_LIMIT = 255
TEXT_LIMIT = 100


def length_limit(column: str) -> int:
    if column in ID_COLUMNS:
        return ID_LIMIT
    if column == "product_name":
        return PRODUCT_NAME_LIMIT
    return TEXT_LIMIT


def string_columns(table: str) -> list[str]:
    return [f.name for f in TABLE_SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
