"""Input tables and the per-year slices every analysis starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth import defaults
from hearth.schemas import INCOME_LINES, INCOME_TABLE, LISTING_LINES, LISTING_TABLE

# Declared layouts of the input tables.  Reading with them skips schema
# inference, which on a table of many files means sampling file footers
# before any job is planned.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "agi_lines": INCOME_LINES,
    "inventory_lines": LISTING_LINES,
    "agi_zip": INCOME_TABLE,
    "inventory_zip": LISTING_TABLE,
}


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet`` with its declared schema, if it has one."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def income_rows(agi_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Income rows of one tax year (a filter the parquet scan applies)."""
    return agi_zip.where(F.col("tax_year") == F.lit(year))


def listing_rows(inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Listing rows whose month ``yyyymm`` lies in January to December of ``year``."""
    return inventory_zip.where(F.col("date_col").between(year * 100 + 1, year * 100 + 12))


def listing_year_rows(inventory_zip: DataFrame) -> DataFrame:
    """Every listing row of a proper month, tagged with its calendar year."""
    month = F.col("date_col") % 100
    return inventory_zip.where(month.between(1, 12)).withColumn(
        "year", F.floor(F.col("date_col") / 100).cast("int")
    )
