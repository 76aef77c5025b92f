"""Places and running sums inside groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.components import stored

# Rows of a group that one task sums in order.
SLICE_ROWS = 4096


def numbered(rows: DataFrame, group: str, order: Sequence[Column], columns: Sequence[Column | str], ties: Sequence[str] = ()) -> DataFrame:
    """Give every row its place ``at`` (from 0) in its group and the group's ``size``.

    ``columns`` are what stays of a row beside ``group``, which must not be null.
    All rows are sorted together over many tasks; only the number of rows that each
    task holds of a group is then summed up, so a group with most of the rows is no
    burden.  Rows equal in ``order`` stay in one task, in order of ``ties``, which may be long texts.
    """
    # In a sorted partition this number rises by one from row to row; its upper bits are the partition's own.
    place = F.monotonically_increasing_id().alias("_place")
    by = [F.col(group), *order]
    rows = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by, *ties).select(group, *columns, place))
    part = F.shiftrightunsigned("_place", 33)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy(group, part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    runs = runs.select(group, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(Window.partitionBy(group)).alias("size"))
    placed = rows.withColumn("_part", part).join(runs, [group, "_part"])
    return placed.withColumn("at", F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift")


def running_sums(rows: DataFrame, group: str, at: str, sums: dict[str, Column]) -> DataFrame:
    """Add the sums of the given whole numbers over all rows of the group up to each one, in order of ``at``.

    ``at`` numbers the rows of a group without gaps.  A group is summed in slices.
    """
    rows = rows.withColumns({"_slice": F.floor(F.col(at) / SLICE_ROWS), **sums})
    inside = Window.partitionBy(group, "_slice").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(group, "_slice").agg(*[F.sum(c).alias(f"_all_{c}") for c in sums])
    slices = slices.select(group, "_slice", *[F.coalesce(F.sum(f"_all_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    summed = rows.withColumns({c: F.sum(c).over(inside) for c in sums}).join(slices, [group, "_slice"])
    return summed.withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in sums}).drop("_slice", *[f"_before_{c}" for c in sums])
