"""Exact weighted quantiles of large groups without sorting them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges of values per factor of e, in which weights are summed first.
RANGES = 64


def weighted_quantiles(rows: DataFrame, keys: Sequence[str], value: str, weight: str, shares: dict[str, float], total: str = "total") -> DataFrame:
    """Per group the total weight and, for each share, the smallest value at or below which that share of weight lies.

    ``shares`` names the output columns.  Rows need a value and a weight above zero.
    A first pass sums weights per narrow range of values and finds the range that each
    quantile lies in; only the distinct values of those ranges are then put in order, so a
    group with most of the rows is no burden.  Keys must not be null.
    """
    keys = list(keys)
    spread = F.when(F.col(value) > 0, F.floor(F.ln(value) * RANGES)).otherwise(F.lit(-(2**40)))
    values = rows.groupBy(*keys, spread.alias("_range"), F.col(value).alias("_value")).agg(F.sum(weight).alias("_weight"))
    ranges = values.groupBy(*keys, "_range").agg(F.sum("_weight").alias("_all"))
    ordered = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("_upto", F.sum("_all").over(ordered)).withColumn("_total", F.max("_upto").over(Window.partitionBy(*keys)))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(share).alias("share")) for name, share in shares.items()]))
    aims = ranges.select(*keys, "_range", "_all", "_upto", "_total", wanted.alias("_aim")).withColumn("_goal", F.col("_aim.share") * F.col("_total"))
    aims = aims.where((F.col("_upto") >= F.col("_goal")) & (F.col("_upto") - F.col("_all") < F.col("_goal")))

    inside = Window.partitionBy(*keys, "_aim.name").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    near = values.join(aims, [*keys, "_range"]).withColumn("_reached", F.sum("_weight").over(inside) + F.col("_upto") - F.col("_all"))
    hit = F.col("_reached") >= F.col("_goal")
    return near.groupBy(*keys).agg(
        F.first("_total").alias(total), *[F.min(F.when(hit & (F.col("_aim.name") == name), F.col("_value"))).alias(name) for name in shares])
