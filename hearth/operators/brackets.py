"""How a ZIP's returns spread over income brackets (``agi_stub``).

Shares are computed from per-ZIP totals made by partial aggregation, never
by collecting a ZIP's rows together, so a ZIP holding a large part of the
data does not make one task hold its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions import safe_ratio


def zip_totals(income: DataFrame) -> DataFrame:
    """Total returns per ZIP over all brackets (``total_n1``)."""
    return income.groupBy("zipcode").agg(F.sum("n1").alias("total_n1"))


def bracket_rows_with_share(income: DataFrame, bracket: int) -> DataFrame:
    """Rows of one bracket with ``percentage`` = n1 * 100 / the ZIP's total returns."""
    rows = income.where(F.col("agi_stub") == F.lit(bracket)).select("zipcode", "n1", "agi_stub")
    return rows.join(zip_totals(income), "zipcode", "inner").select(
        "zipcode", "n1", "agi_stub", safe_ratio(F.col("n1") * F.lit(100), F.col("total_n1")).alias("percentage")
    )


def bracket_disparity(income: DataFrame, low: int, high: int) -> DataFrame:
    """Per ZIP with rows of both brackets: total returns, both shares and their gap.

    One conditional aggregate per ZIP: total returns, returns in each of the
    two brackets and whether each bracket has a row at all.
    """
    stub = F.col("agi_stub")
    per_zip = income.groupBy("zipcode").agg(
        F.sum("n1").alias("total_n1"),
        F.sum(F.when(stub == F.lit(low), F.col("n1"))).alias("_low_n1"),
        F.sum(F.when(stub == F.lit(high), F.col("n1"))).alias("_high_n1"),
        F.count_if(stub == F.lit(low)).alias("_low_rows"),
        F.count_if(stub == F.lit(high)).alias("_high_rows"),
    )
    both = per_zip.where((F.col("_low_rows") > 0) & (F.col("_high_rows") > 0))
    shares = both.select(
        "zipcode",
        "total_n1",
        safe_ratio(F.lit(100) * F.col("_low_n1"), F.col("total_n1")).alias("percentage_low"),
        safe_ratio(F.lit(100) * F.col("_high_n1"), F.col("total_n1")).alias("percentage_high"),
    )
    return shares.withColumn("diff", F.col("percentage_high") - F.col("percentage_low"))


def bracket_shares(income: DataFrame) -> DataFrame:
    """Every ZIP and bracket present: summed returns and percentage of the ZIP's returns.

    Returns are first summed per (ZIP, bracket) with partial aggregation; the
    ZIP total is then a window over those few rows per ZIP.
    """
    per_bracket = income.groupBy("zipcode", "agi_stub").agg(F.sum("n1").alias("n1"))
    total = F.sum("n1").over(Window.partitionBy("zipcode"))
    return per_bracket.select(
        "zipcode", "agi_stub", "n1", safe_ratio(F.lit(100) * F.col("n1"), total).alias("percentage")
    )
