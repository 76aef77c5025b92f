"""Cleaning jobs that leave their outputs as catalog tables.

Each run writes below ``<output_root>/<database>/<table>/<run id>`` and then
points the table at that folder, so a rerun replaces what the table holds
and a run stopped halfway leaves the previous contents in place.

Outputs of ``clean_income_job``:
  ``income_line_groups`` (folder) kept projections with their counts, which text and table derive from
  ``income_clean``       typed rows with ``dup_count``, partitioned by tax year, ZIP-clustered
  ``income_clean_text``  per tax year one text file of ``text<TAB>count`` lines in byte order
  ``income_rejects``     every dropped raw line with its reason

``clean_listings_job`` writes ``listings_clean`` (partitioned by month,
ZIP-clustered), ``listings_clean_text`` (one file) and ``listings_rejects``
the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth import defaults
from hearth.operators import cleaning
from hearth.schemas import INCOME_CLEAN, LISTING_CLEAN
from hearth.session import new_run_id
from hearth.sources.catalog import create_table, ensure_database

DEFAULT_DATABASE = "hearth"

_INCOME_TEXT = T.StructType([T.StructField("value", T.StringType()), T.StructField("tax_year", T.IntegerType())])
_LINE_TEXT = T.StructType([T.StructField("value", T.StringType())])
_INCOME_REJECTS = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
     T.StructField("tax_year", T.IntegerType())]
)
_LISTING_REJECTS = T.StructType([T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])


@dataclass(frozen=True)
class TableSpace:
    """Where a job's tables live: a database and a root folder for run folders."""

    output_root: str
    database: str = DEFAULT_DATABASE

    def table(self, name: str) -> str:
        """Qualified catalog name of table ``name``."""
        return f"{self.database}.{name}"

    def run_folder(self, name: str, run_id: str) -> str:
        """The folder one run writes table ``name`` to."""
        return f"{self.output_root.rstrip('/')}/{self.database}/{name}/{run_id}"

    def prepare(self, spark: SparkSession) -> None:
        """Create the database, located below the output root, unless it exists."""
        ensure_database(spark, self.database, f"{self.output_root.rstrip('/')}/{self.database}")


def write_table(
    spark: SparkSession,
    df: DataFrame,
    space: TableSpace,
    name: str,
    schema: T.StructType,
    run_id: str,
    partition_by: tuple[str, ...] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` to a fresh run folder, then point table ``name`` at it, and return the table.

    Until all rows are written the table keeps what it held.
    """
    table, location = space.table(name), space.run_folder(name, run_id)
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    df.select(*columns).write.partitionBy(*partition_by).format(fmt).save(location)
    create_table(spark, table, schema, location, partition_by, fmt)
    return spark.table(table)


def run_together(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions from separate threads so their jobs overlap; results in order."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _partitioned_schema(schema: T.StructType, partition_by: tuple[str, ...]) -> T.StructType:
    """Table column order: data columns first, partition columns last."""
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[p] for p in partition_by]
    return T.StructType(data + parts)


def _clustered(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows gathered per table partition into right-sized tasks, sorted by ZIP within each.

    The ``rebalance`` hint lets adaptive execution size the write tasks:
    rows of one year or month go together, small tasks are merged and a
    skewed one is split, so the table gets a few well-sized files per
    partition instead of one small file per upstream task.  Sorting by ZIP
    keeps each file's ZIP range narrow, so ZIP-range filters (a state or
    region) skip parquet row groups by their min/max statistics.
    """
    return df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, "zipcode")


def _write_income_clean(spark: SparkSession, typed: DataFrame, space: TableSpace, table: str,
                        run_id: str) -> DataFrame:
    schema = _partitioned_schema(INCOME_CLEAN, ("tax_year",))
    out = write_table(spark, _clustered(typed, "tax_year"), space, table, schema, run_id, ("tax_year",))
    return out.select(*INCOME_CLEAN.fieldNames())


def _write_listings_clean(spark: SparkSession, typed: DataFrame, space: TableSpace, table: str,
                          run_id: str) -> DataFrame:
    schema = _partitioned_schema(LISTING_CLEAN, ("date_col",))
    out = write_table(spark, _clustered(typed, "date_col"), space, table, schema, run_id, ("date_col",))
    return out.select(*LISTING_CLEAN.fieldNames())


def load_income_table(spark: SparkSession, agi_lines: DataFrame, space: TableSpace, *,
                      table: str = "income_clean", run_id: str | None = None) -> DataFrame:
    """Rebuild the cleaned income table from raw lines; returns it in the cleaned column order.

    The table is partitioned by tax year and clustered by ZIP within files.
    """
    run_id = run_id or new_run_id()
    space.prepare(spark)
    return _write_income_clean(spark, cleaning.clean_income(agi_lines), space, table, run_id)


def load_listings_table(spark: SparkSession, inventory_lines: DataFrame, space: TableSpace, *,
                        table: str = "listings_clean", start: str = defaults.LISTING_START,
                        end: str = defaults.LISTING_END, run_id: str | None = None) -> DataFrame:
    """Rebuild the cleaned listing table from raw lines for the month range ``start..end``.

    The table is partitioned by month and clustered by ZIP within files.
    """
    run_id = run_id or new_run_id()
    space.prepare(spark)
    return _write_listings_clean(spark, cleaning.clean_listings(inventory_lines, start, end), space, table, run_id)


def write_income_rejects(spark: SparkSession, agi_lines: DataFrame, space: TableSpace, *,
                         run_id: str | None = None, table: str = "income_rejects") -> DataFrame:
    """Quarantine every dropped raw income line, with its reason, in a table of its own."""
    run_id = run_id or new_run_id()
    space.prepare(spark)
    out = write_table(spark, cleaning.income_line_rejects(agi_lines), space, table, _INCOME_REJECTS, run_id, ("tax_year",))
    return out.select("value", "tax_year", "reason")


def write_listing_rejects(spark: SparkSession, inventory_lines: DataFrame, space: TableSpace, *,
                          start: str = defaults.LISTING_START, end: str = defaults.LISTING_END,
                          run_id: str | None = None, table: str = "listings_rejects") -> DataFrame:
    """Quarantine every dropped raw listing line, with its reason, in a table of its own."""
    run_id = run_id or new_run_id()
    space.prepare(spark)
    return write_table(spark, cleaning.listing_line_rejects(inventory_lines, start, end), space, table,
                       _LISTING_REJECTS, run_id)


@dataclass(frozen=True)
class CleanOutputs:
    """Tables a cleaning run produced."""

    clean: DataFrame
    text: DataFrame
    rejects: DataFrame


def clean_income_job(spark: SparkSession, agi_lines: DataFrame, space: TableSpace, *,
                     run_id: str | None = None, prefix: str = "income",
                     single_text_file: bool = True) -> CleanOutputs:
    """Clean raw income lines into per-year counted text, the typed table and rejects.

    Only kept lines are grouped: their projections, counted per tax year and
    text, are written to this run's folder, and text and typed table derive from
    that.  Dropped lines go straight from the scan to their table.

    ``single_text_file`` writes each year's text as one file (one writer per
    year).  When a year's cleaned text is too large for one task, pass
    False: the text is range-partitioned on (year, line) and written by many
    tasks, and the part files of a year, taken in name order, are in byte
    order.
    """
    run_id = run_id or new_run_id()
    space.prepare(spark)
    kept = _stage(spark, cleaning.count_income_copies(cleaning.income_projection(agi_lines)),
                  space.run_folder(f"{prefix}_line_groups", run_id))

    def text() -> DataFrame:
        text_df = kept.select("tax_year", cleaning.income_text_line(kept).alias("value"))
        if single_text_file:
            ordered = text_df.repartition("tax_year").sortWithinPartitions("tax_year", "value")
        else:
            ordered = text_df.repartitionByRange("tax_year", "value").sortWithinPartitions("tax_year", "value")
        return write_table(spark, ordered, space, f"{prefix}_clean_text", _INCOME_TEXT, run_id,
                           ("tax_year",), fmt="text")

    def typed() -> DataFrame:
        return _write_income_clean(spark, cleaning.type_income(kept), space, f"{prefix}_clean", run_id)

    def rejects() -> DataFrame:
        return write_income_rejects(spark, agi_lines, space, run_id=run_id, table=f"{prefix}_rejects")

    text_table, clean, rejected = run_together(text, typed, rejects)
    return CleanOutputs(clean, text_table.select("tax_year", F.col("value").alias("line")), rejected)


def _stage(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Write an intermediate result to this run's folder and read it back (cuts the lineage)."""
    df.write.parquet(location)
    return spark.read.parquet(location)


def clean_listings_job(spark: SparkSession, inventory_lines: DataFrame, space: TableSpace, *,
                       start: str = defaults.LISTING_START, end: str = defaults.LISTING_END,
                       run_id: str | None = None, prefix: str = "listings",
                       single_text_file: bool = True) -> CleanOutputs:
    """Clean raw listing lines into counted text (one file by default), the typed table and rejects.

    Works as ``clean_income_job`` does.
    """
    run_id = run_id or new_run_id()
    space.prepare(spark)
    kept = _stage(spark, cleaning.count_listing_copies(cleaning.listing_projection(inventory_lines, start, end)),
                  space.run_folder(f"{prefix}_line_groups", run_id))

    def text() -> DataFrame:
        text_df = kept.select(cleaning.listing_text_line(kept).alias("value"))
        if single_text_file:
            ordered = text_df.repartition(1).sortWithinPartitions("value")
        else:
            ordered = text_df.repartitionByRange("value").sortWithinPartitions("value")
        return write_table(spark, ordered, space, f"{prefix}_clean_text", _LINE_TEXT, run_id, fmt="text")

    def typed() -> DataFrame:
        return _write_listings_clean(spark, cleaning.type_listings(kept), space, f"{prefix}_clean", run_id)

    def rejects() -> DataFrame:
        return write_listing_rejects(spark, inventory_lines, space, start=start, end=end, run_id=run_id,
                                     table=f"{prefix}_rejects")

    text_table, clean, rejected = run_together(text, typed, rejects)
    return CleanOutputs(clean, text_table.select(F.col("value").alias("line")), rejected)
