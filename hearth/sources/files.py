"""Reading the source delimited files and exposing tables to SQL.

The cleaners take one row per physical line.  These readers produce that
shape straight from the text files (header, blank and note lines included),
read cleaned headerless CSV back by position, and register frames as views
for ad hoc SQL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions import to_double, to_int


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per physical line of the text files at ``path`` (a file, folder or glob)."""
    return spark.read.text(path)


def read_income_files(spark: SparkSession, paths_by_year: Mapping[int, str]) -> DataFrame:
    """Raw income lines of several yearly files, each tagged with its ``tax_year``."""
    frames = [read_lines(spark, path).withColumn("tax_year", F.lit(year).cast("int"))
              for year, path in sorted(paths_by_year.items())]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# The year in a file's name, also where the "file" is a folder of parts: four digits, or two that begin the name.
YEAR_IN_NAME = r"/(?:[^/]*?((?:19|20)\d\d)|(\d\d)(?=\D))[^/]*\.(?:csv|txt)(?:\.\w+)?(?:/[^/]*)?$"


def read_yearly_lines(spark: SparkSession, folder: str, year_pattern: str = YEAR_IN_NAME) -> DataFrame:
    """Raw lines of all ``.csv`` and ``.txt`` files in ``folder``, with the ``tax_year`` their file is named for.

    The name holds one year, as in ``income_2018.csv``, ``income_2018.csv.gz`` or ``18income.csv``.
    ``year_pattern`` is matched with the file's path; its groups hold a year of four digits, or
    the last two.  A file without a year raises an error when its lines are read.
    """
    path = F.col("_metadata.file_path")
    groups = F.concat(*[F.regexp_extract(path, year_pattern, i) for i in range(1, re.compile(year_pattern).groups + 1)])
    number = groups.try_cast("int")
    year = F.when(F.length(groups) > 2, number).when(number < 70, number + 2000).otherwise(number + 1900)
    unknown = F.raise_error(F.concat(F.lit("no tax year in the name of "), path)).cast("int")
    return spark.read.text(f"{folder.rstrip('/')}/*").select("value", F.coalesce(year, unknown).alias("tax_year"))


def typed_fields(fields: Column, schema: T.StructType) -> list[Column]:
    """Columns of ``schema`` taken by position from an array of text fields.

    Empty fields become null; numbers are parsed from their text (anything
    that is not a finite plain number becomes null), so one malformed value
    never fails a read.
    """
    cols = []
    for i, field in enumerate(schema.fields):
        text = F.get(fields, i)
        text = F.when(text != F.lit(""), text)
        if isinstance(field.dataType, T.IntegerType):
            value = to_int(text)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = to_double(text)
        elif isinstance(field.dataType, T.LongType):
            value = to_double(text).cast("long")
        else:
            value = text
        cols.append(value.cast(field.dataType).alias(field.name))
    return cols


def read_positional_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless, unquoted CSV read as text and named by position (fields split on every comma)."""
    return read_lines(spark, path).select(*typed_fields(F.split(F.col("value"), ",", -1), schema))


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Expose each frame as a temporary view of the given name for ``spark.sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name the columns of a frame read without a header (``_c0``, ``_c1``, ...) in order."""
    return df.toDF(*names)
