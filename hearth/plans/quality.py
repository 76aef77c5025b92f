"""Data-quality reports on the typed tables: repeated and revised rows.

Both tables can hold more than one row for what should be a single key:
exact repeats and later revisions.  The analyses count every row, so these
reports show how many keys are affected and how far their values spread.
Keys with more than one row are found first, from the keys alone; only their
rows are then compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.schemas import INCOME_COLUMNS, LISTING_COLUMNS


def _repeated(table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key has other rows too."""
    often = table.groupBy(*keys).count().where("count > 1").select(*keys)
    return table.join(often, keys, "left_semi")


def listing_revision_report(inventory_zip: DataFrame) -> DataFrame:
    """(month, ZIP) keys with more than one listing row: row counts and value spread."""
    whole_row = F.struct(*[F.col(c) for c in LISTING_COLUMNS])
    keys = ["date_col", "zipcode"]
    per_key = _repeated(inventory_zip, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.min("median_listing_price").alias("min_median_listing_price"),
        F.max("median_listing_price").alias("max_median_listing_price"),
        F.min("active_listing_count").alias("min_active_listing_count"),
        F.max("active_listing_count").alias("max_active_listing_count"),
    )
    return per_key


def income_revision_report(agi_zip: DataFrame) -> DataFrame:
    """(ZIP, tax year, bracket) keys with more than one income row: row counts and value spread."""
    whole_row = F.struct(*[F.col(c) for c in INCOME_COLUMNS])
    keys = ["zipcode", "tax_year", "agi_stub"]
    per_key = _repeated(agi_zip, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.min("n1").alias("min_n1"),
        F.max("n1").alias("max_n1"),
        F.min("total_income").alias("min_total_income"),
        F.max("total_income").alias("max_total_income"),
    )
    return per_key
