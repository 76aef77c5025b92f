"""Jobs that start from delivered text files instead of loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth import defaults
from hearth.operators import cleaning
from hearth.plans.cleaning_jobs import TableSpace, load_income_table, load_listings_table, write_table
from hearth.plans.national import state_years_to_buy_by_year
from hearth.functions import safe_ratio
from hearth.schemas import INCOME_TABLE, LISTING_TABLE
from hearth.session import new_run_id
from hearth.sources.catalog import move_partition
from hearth.sources.files import read_lines, read_yearly_lines
from hearth.sources.quoted_listings import read_quoted_listings

_STATE_YEARS = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("state", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ("a", "m", "diff", "years")],
])


def affordability_from_text_files(spark: SparkSession, income_files: str, listing_files: str, space: TableSpace) -> DataFrame:
    """Clean folders of raw text files and report every state's years to buy for every year.

    ``income_files`` holds one or more files per tax year, each with the year in its
    name; ``listing_files`` holds the listing history.  Leaves both cleaned tables and
    the state table in ``space``; a rerun replaces them.
    """
    income = load_income_table(spark, read_yearly_lines(spark, income_files), space)
    listings = load_listings_table(spark, read_lines(spark, listing_files), space,
                                   start=defaults.FIRST_MONTH, end=defaults.LAST_MONTH)
    states = state_years_to_buy_by_year(income, listings)
    return write_table(spark, states, space, "state_years_to_buy", _STATE_YEARS, new_run_id())


def load_income_history(spark: SparkSession, agi_zip: DataFrame, space: TableSpace, table: str = "income_history") -> DataFrame:
    """Load typed income rows of all years as a table partitioned by tax year."""
    space.prepare(spark)
    return write_table(spark, agi_zip.hint("rebalance", "tax_year"), space, table, INCOME_TABLE, new_run_id(), ("tax_year",))


def replace_income_year(spark: SparkSession, delivered_lines: DataFrame, space: TableSpace, year: int = defaults.YEAR,
                        table: str = "income_history") -> DataFrame:
    """Replace one tax year of a loaded income table by that year's raw lines; other years stay as they are.

    The cleaned rows are written to a folder of their own first, then the table's
    partition is pointed at it.  A run stopped before that changes nothing, and a
    rerun gives the same table.
    """
    rows = cleaning.clean_income(delivered_lines.where(F.col("tax_year") == year)).drop("dup_count", "tax_year")
    location = space.run_folder(f"{table}_{year}", new_run_id())
    rows.hint("rebalance").write.parquet(location)
    return move_partition(spark, space.table(table), {"tax_year": year}, location).select(*INCOME_TABLE.fieldNames())


def load_listing_history(spark: SparkSession, inventory_zip: DataFrame, space: TableSpace, table: str = "listing_history") -> DataFrame:
    """Load typed listing rows of all months as a table."""
    space.prepare(spark)
    return write_table(spark, inventory_zip, space, table, LISTING_TABLE, new_run_id())


def merge_listing_delivery(spark: SparkSession, delivered_lines: DataFrame, space: TableSpace, table: str = "listing_history") -> DataFrame:
    """Merge a delivered listing history (``value``, quoted CSV) into the loaded table.

    A month and ZIP in the delivery has only delivered rows afterwards, exact repeats once;
    all others stay as they are.  Malformed lines go to ``<table>_malformed``.  The merged
    table is written whole before the catalog points at it, so a run stopped earlier
    changes nothing, and a second run of the same delivery gives the same table.
    """
    run_id = new_run_id()
    parsed = read_quoted_listings(delivered_lines)
    write_table(spark, parsed.where("malformed IS NOT NULL").select("malformed"), space, f"{table}_malformed",
                T.StructType([T.StructField("malformed", T.StringType())]), run_id)
    columns = LISTING_TABLE.fieldNames()
    delivered = parsed.where("malformed IS NULL AND zipcode IS NOT NULL").select(*columns).distinct()
    stays = spark.table(space.table(table)).select(*columns).join(delivered.select("date_col", "zipcode").distinct(), ["date_col", "zipcode"], "left_anti")
    return write_table(spark, stays.select(*columns).unionByName(delivered), space, table, LISTING_TABLE, run_id)


def income_delivery_check(agi_lines: DataFrame) -> DataFrame:
    """Each delivered income year beside the one before it, per state.

    Gives the state's ZIPs, how many are new or lost, its returns and income, and by how
    many percent those exceed the year before.  A state that vanished has a row of zero ZIPs.
    """
    rows = cleaning.clean_income(agi_lines)
    zips = rows.groupBy("tax_year", "state", "zipcode").agg(F.sum("n1").alias("returns"), F.sum("total_income").alias("income"))
    years = zips.select("tax_year").distinct()
    in_order = Window.orderBy("tax_year")
    years = years.select("tax_year", F.lead("tax_year").over(in_order).alias("next"), F.lag("tax_year").over(in_order).isNull().alias("first"))
    before = zips.join(years.where("next IS NOT NULL"), "tax_year").select(
        F.col("next").alias("tax_year"), F.struct("state").alias("of"), "zipcode", F.col("returns").alias("old_returns"),
        F.col("income").alias("old_income"), F.lit(True).alias("old"))
    now = zips.select("tax_year", F.struct("state").alias("of"), "zipcode", "returns", "income", F.lit(True).alias("new"))
    sums = now.join(before, ["tax_year", "of", "zipcode"], "full_outer").groupBy("tax_year", "of").agg(
        F.count("new").alias("zips"), F.count_if(F.col("old").isNull()).alias("new_zips"), F.count_if(F.col("new").isNull()).alias("lost_zips"),
        *[F.sum(c).alias(c) for c in ("returns", "income", "old_returns", "old_income")])
    changes = [((safe_ratio(F.col(c), F.col(f"old_{c}")) - 1) * 100).alias(f"{c}_change") for c in ("returns", "income")]
    return sums.join(years.select("tax_year", "first"), "tax_year").select(
        "tax_year", "of.state", "zips", *[F.when(~F.col("first"), F.col(c)).alias(c) for c in ("new_zips", "lost_zips")], "returns", "income", *changes)
