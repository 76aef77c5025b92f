"""Audits and profiles of the raw and cleaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth import defaults
from hearth.functions import utf8_bytes, word_count
from hearth.operators import cleaning, profiling
from hearth.operators.ranking import first_rows
from hearth.schemas import INCOME_COLUMNS, INCOME_MEASURES, LISTING_MEASURES
from hearth.sources import income_rows
from hearth.sources.counted_text import counted_lines


def _groups(agi_lines: DataFrame, inventory_lines: DataFrame, start: str, end: str,
            with_sizes: bool = False) -> dict[str, DataFrame]:
    return {
        "income": cleaning.income_line_groups(agi_lines),
        "listings": cleaning.listing_line_groups(inventory_lines, start, end),
    }


def record_count_audit(agi_lines: DataFrame, inventory_lines: DataFrame,
                       start: str = defaults.LISTING_START, end: str = defaults.LISTING_END) -> DataFrame:
    """Physical lines of both raw inputs and rows of both cleaned outputs, one raw scan per input."""
    frames = []
    for name, groups in _groups(agi_lines, inventory_lines, start, end).items():
        totals = groups.agg(
            F.coalesce(F.sum("dup_count"), F.lit(0)).cast("long").alias("raw"),
            F.count_if(F.col("kept")).alias("clean"),
        )
        frames.append(totals.select(F.inline(F.array(
            F.struct(F.lit(f"{name}_raw").alias("dataset"), F.col("raw").alias("lines")),
            F.struct(F.lit(f"{name}_clean").alias("dataset"), F.col("clean").alias("lines")),
        ))))
    return frames[0].unionByName(frames[1])


def text_size_profile(agi_lines: DataFrame, inventory_lines: DataFrame,
                      start: str = defaults.LISTING_START, end: str = defaults.LISTING_END) -> DataFrame:
    """Lines, words and bytes of the raw lines and of the cleaned counted-text lines, one raw scan per input."""
    line_of = {"income": cleaning.income_text_line, "listings": cleaning.listing_text_line}
    frames = []
    for name, groups in _groups(agi_lines, inventory_lines, start, end, with_sizes=True).items():
        kept = F.col("kept")
        line = line_of[name](groups)
        totals = groups.agg(
            F.coalesce(F.sum("dup_count"), F.lit(0)).cast("long").alias("raw_lines"),
            F.coalesce(F.sum("raw_words"), F.lit(0)).cast("long").alias("raw_words"),
            F.coalesce(F.sum("raw_bytes"), F.lit(0)).cast("long").alias("raw_bytes"),
            F.count_if(kept).alias("clean_lines"),
            F.coalesce(F.sum(F.when(kept, word_count(line))), F.lit(0)).cast("long").alias("clean_words"),
            F.coalesce(F.sum(F.when(kept, utf8_bytes(line) + 1)), F.lit(0)).cast("long").alias("clean_bytes"),
        )
        frames.append(totals.select(F.inline(F.array(
            F.struct(F.lit(f"{name}_raw").alias("dataset"), F.col("raw_lines").alias("lines"),
                     F.col("raw_words").alias("words"), F.col("raw_bytes").alias("bytes")),
            F.struct(F.lit(f"{name}_clean").alias("dataset"), F.col("clean_lines").alias("lines"),
                     F.col("clean_words").alias("words"), F.col("clean_bytes").alias("bytes")),
        ))))
    return frames[0].unionByName(frames[1])


def reconcile_counts(name: str, raw: DataFrame, rejects: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: raw, rejected and kept lines (sum of dup_count), cleaned rows, and whether they balance.

    For outputs already written (rejects and cleaned tables).  Built as a
    union of three single-row aggregates summed together, so nothing is joined.
    """
    zero = F.lit(0).cast("long")
    parts = raw.agg(F.count(F.lit(1)).alias("raw_lines"), zero.alias("rejected_lines"),
                    zero.alias("kept_lines"), zero.alias("clean_rows")).unionByName(
        rejects.agg(zero.alias("raw_lines"), F.count(F.lit(1)).alias("rejected_lines"),
                    zero.alias("kept_lines"), zero.alias("clean_rows"))).unionByName(
        clean.agg(zero.alias("raw_lines"), zero.alias("rejected_lines"),
                  F.coalesce(F.sum("dup_count"), zero).cast("long").alias("kept_lines"),
                  F.count(F.lit(1)).alias("clean_rows")))
    totals = parts.agg(*[F.sum(c).cast("long").alias(c)
                         for c in ["raw_lines", "rejected_lines", "kept_lines", "clean_rows"]])
    return _balanced(totals, name)


def _balanced(totals: DataFrame, name: str) -> DataFrame:
    return totals.select(
        F.lit(name).alias("dataset"), "raw_lines", "rejected_lines", "kept_lines", "clean_rows",
        (F.col("raw_lines") == F.col("rejected_lines") + F.col("kept_lines")).alias("balanced"),
    )


def clean_count_reconciliation(agi_lines: DataFrame, inventory_lines: DataFrame,
                               start: str = defaults.LISTING_START, end: str = defaults.LISTING_END) -> DataFrame:
    """Raw lines = rejected + kept lines, and kept lines collapse into cleaned rows; one raw scan per input."""
    frames = []
    for name, groups in _groups(agi_lines, inventory_lines, start, end).items():
        kept = F.col("kept")
        zero = F.lit(0).cast("long")
        totals = groups.agg(
            F.coalesce(F.sum("dup_count"), zero).cast("long").alias("raw_lines"),
            F.coalesce(F.sum(F.when(~kept, F.col("dup_count"))), zero).cast("long").alias("rejected_lines"),
            F.coalesce(F.sum(F.when(kept, F.col("dup_count"))), zero).cast("long").alias("kept_lines"),
            F.count_if(kept).alias("clean_rows"),
        )
        frames.append(_balanced(totals, name))
    return frames[0].unionByName(frames[1])


def describe_schema(spark: SparkSession, agi_lines: DataFrame, inventory_lines: DataFrame) -> DataFrame:
    """Column names and SQL types of the two cleaned tables, in column order."""
    return profiling.describe_schemas(spark, {
        "income_clean": cleaning.clean_income(agi_lines),
        "listings_clean": cleaning.clean_listings(inventory_lines),
    })


def profile_income(agi_zip: DataFrame) -> DataFrame:
    """Numeric minimum and maximum of every numeric income column, over all years."""
    return profiling.column_ranges(agi_zip, ["agi_stub", *INCOME_MEASURES, "tax_year"])


def profile_listings(inventory_zip: DataFrame) -> DataFrame:
    """Numeric minimum and maximum of every listing column other than the ZIP."""
    return profiling.column_ranges(inventory_zip, ["date_col", *LISTING_MEASURES])


def approx_state_zip_counts(agi_zip: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct ZIPs per state over all years (HyperLogLog++)."""
    return profiling.approx_distinct_per_group(agi_zip, "state", "zipcode", "approx_zips", relative_error)


def approx_listing_percentiles(inventory_zip: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each listing measure over the whole history."""
    return profiling.approx_quartiles(inventory_zip, LISTING_MEASURES, accuracy)


def export_lines(agi_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """One year of the income table as counted-text lines (``line``), unordered."""
    return counted_lines(income_rows(agi_zip, year), INCOME_COLUMNS)


def cleaned_lines_head_tail(agi_lines: DataFrame, year: int = defaults.YEAR, n: int = 10) -> DataFrame:
    """First and last ``n`` counted-text lines of one year's cleaned income, in byte order.

    Each end is a distributed top-k; only ``2 * n`` lines are ever sorted together.
    """
    lines = cleaning.income_counted_lines(agi_lines.where(F.col("tax_year") == F.lit(year))).select("line")
    head = first_rows(lines, [F.col("line").asc()], n).withColumn("end", F.lit("head"))
    tail = first_rows(lines, [F.col("line").desc()], n).withColumn("end", F.lit("tail"))
    both = head.unionByName(tail)
    position = F.row_number().over(Window.partitionBy("end").orderBy("line"))
    return both.select("end", position.alias("position"), "line")


