"""Schemas of the raw line tables and the cleaned, typed tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs: one row per physical line of a source file.
INCOME_LINES = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("tax_year", T.IntegerType())]
)
LISTING_LINES = T.StructType([T.StructField("value", T.StringType())])

# The ten income columns, in output order.
INCOME_COLUMNS = [
    "zipcode",
    "state",
    "agi_stub",
    "n1",
    "total_income",
    "state_and_local",
    "real_estate",
    "num_paid",
    "paid_amount",
    "taxable_amount",
]
INCOME_MEASURES = INCOME_COLUMNS[3:]

# The eight listing columns, in output order.
LISTING_COLUMNS = [
    "date_col",
    "zipcode",
    "median_listing_price",
    "active_listing_count",
    "median_per_sq_ft",
    "median_sq_ft",
    "avg_listing_price",
    "total_listing_count",
]
LISTING_MEASURES = LISTING_COLUMNS[2:]

# Cleaned income: ten columns, the tax year and the number of raw copies.
INCOME_CLEAN = T.StructType(
    [
        T.StructField("zipcode", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("agi_stub", T.IntegerType()),
        *[T.StructField(c, T.DoubleType()) for c in INCOME_MEASURES],
        T.StructField("tax_year", T.IntegerType()),
        T.StructField("dup_count", T.LongType()),
    ]
)

# Cleaned listings: eight columns and the number of raw copies.
LISTING_CLEAN = T.StructType(
    [
        T.StructField("date_col", T.IntegerType()),
        T.StructField("zipcode", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in LISTING_MEASURES],
        T.StructField("dup_count", T.LongType()),
    ]
)

# The typed tables the analyses read.
INCOME_TABLE = T.StructType(
    [f for f in INCOME_CLEAN.fields if f.name != "dup_count"]
)
LISTING_TABLE = T.StructType(
    [f for f in LISTING_CLEAN.fields if f.name != "dup_count"]
)
