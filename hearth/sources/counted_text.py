"""Counted text: comma-joined rows followed by a tab and a copy count.

This is the text layout of cleaned files: ``field,field,...<TAB>count``.
Fields are not quoted, so they must not contain commas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions import double_text, join_fields
from hearth.sources.files import read_lines, typed_fields


def field_text(df: DataFrame, name: str):
    """Text form of one column: integers plain, doubles shortest with '.0' when whole."""
    data_type = df.schema[name].dataType
    col = F.col(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(col.cast("double"))
    return col.cast("string")


def counted_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """One ``line`` per group of rows equal in ``columns`` (nulls equal): text, tab, group size."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    text = join_fields([field_text(df, c) for c in columns])
    return groups.select(F.concat(text, F.lit("\t"), F.col("_copies").cast("string")).alias("line"))


def write_single_sorted_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write ``column`` as exactly one text file, lines in ascending UTF-8 byte order.

    One file means one writer task; the rows are the already-collapsed
    counted lines, bounded by the distinct rows of the data.
    """
    lines.select(column).repartition(1).sortWithinPartitions(column).write.text(path)


def read_counted_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read counted-text files back into typed rows plus ``dup_count``.

    Fields are taken by position; empty fields become null, numbers are
    parsed from their text (non-numbers null), and ``dup_count`` is the
    number after the tab.
    """
    parts = F.split(F.col("value"), "\t", 2)
    fields = F.split(F.get(parts, 0), ",", -1)
    count = F.get(parts, 1).try_cast("long").alias("dup_count")
    return read_lines(spark, path).select(*typed_fields(fields, schema), count)
