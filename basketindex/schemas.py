"""Column lists and types of the feeds and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a price file, in the fixed order every loader conforms to.
PRICE_COLUMNS = ("product_id", "category_id", "name", "price", "change_date")
CATEGORY_COLUMNS = ("category_id", "category", "hierarchy", "weight", "price", "parent")
PRODUCT_COLUMNS = ("product_id", "category_id", "name", "weight", "price", "change_count")

# Base date of the index when none is given.
DEFAULT_BASE_DATE = "2025-05-17"

INDEX_TYPES = ("laspeyres", "paasche", "fisher")
LEVEL_TOTAL = "total"
LEVEL_CATEGORY = "category"
TOTAL_CATEGORY_ID = 0
TOTAL_CATEGORY_NAME = "ALL"

CATEGORY = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("hierarchy", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("parent", T.LongType()),
    T.StructField("load_time", T.TimestampType()),
])

PRODUCT_FULL = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("change_count", T.LongType()),
    T.StructField("load_time", T.TimestampType()),
    T.StructField("dt", T.DateType()),
])

PRODUCT_PRICE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("load_time", T.TimestampType()),
    T.StructField("change_date", T.DateType()),
])

INDEX_RESULT = T.StructType([
    T.StructField("index_level", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("index_type", T.StringType()),
    T.StructField("index_value", T.DoubleType()),
    T.StructField("base_date", T.DateType()),
    T.StructField("compute_time", T.TimestampType()),
    T.StructField("date", T.DateType()),
])

# Per load, day, product and category: what its valid prices add to the geometric mean.
PRICE_SUMS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("log_sum", T.DoubleType()),
    T.StructField("observations", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("change_date", T.DateType()),
])

# Ledger of price files committed to product_price, one row per path.
PRICE_LOADS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("kept_rows", T.LongType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("load_time", T.TimestampType()),
])

# Partition column of each partitioned table.
PARTITION_COLUMN = {"product_full": "dt", "price_sums": "change_date", "index_result": "date"}
# Tables of older warehouses that may still lie in folders by this column.
FORMER_PARTITION_COLUMN = {"product_price": "change_date"}

TABLE_SCHEMAS = {
    "category": CATEGORY,
    "product_full": PRODUCT_FULL,
    "product_price": PRODUCT_PRICE,
    "price_sums": PRICE_SUMS,
    "index_result": INDEX_RESULT,
    "price_loads": PRICE_LOADS,
    "computed_loads": T.StructType([T.StructField("load_id", T.StringType())]),
}

# Column order of the index result as reports return it.
RESULT_COLUMNS = ("date", "index_level", "category_id", "category_name",
                  "index_type", "index_value", "base_date")
CLEAN_PRICE_COLUMNS = ("file_id", "line_no", "product_id", "category_id", "name",
                       "price", "change_date", "source_path")
CLEAN_PRODUCT_COLUMNS = ("product_id", "category_id", "name", "weight", "price",
                         "change_count", "dt")
CLEAN_CATEGORY_COLUMNS = ("category_id", "category", "hierarchy", "weight", "price", "parent")
