"""Per-ZIP income and price measures, and their join.

Income is summed per ``(zipcode, state)`` and listing measures averaged per
``zipcode``; both are hash aggregates with map-side partial aggregation, so
their shuffles carry at most one row per key per task.  The join then meets
two tables of at most one row per key, which Spark broadcasts when its size
check allows and sort-merges otherwise.

Income per return comes in three forms, each a ratio of separate sums (a sum
that has no value is null, and a zero or null divisor gives null):

* ``gross``: ``sum(total_income) * 1000 / sum(n1)``
* ``net_income_tax``: ``(sum(total_income) - sum(state_and_local)) * 1000 / sum(n1)``
* ``net_all_tax``: ``(sum(total_income) - sum(state_and_local) - sum(real_estate)) * 1000 / sum(n1)``
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth import defaults
from hearth.functions import safe_ratio

INCOME_MEASURE_NAMES = ("gross", "net_income_tax", "net_all_tax")

_SUM_COLUMNS = {
    "returns": "n1",
    "sum_total_income": "total_income",
    "sum_state_and_local": "state_and_local",
    "sum_real_estate": "real_estate",
}


def income_sums(income: DataFrame, keys: Sequence[str] = ("zipcode", "state")) -> DataFrame:
    """Separate sums of returns and the three income amounts per key."""
    return income.groupBy(*keys).agg(*[F.sum(src).alias(name) for name, src in _SUM_COLUMNS.items()])


def income_measure(measure: str, scale: int = defaults.INCOME_SCALE) -> Column:
    """One income-per-return measure over the columns of ``income_sums``."""
    total = F.col("sum_total_income")
    if measure == "gross":
        amount = total
    elif measure == "net_income_tax":
        amount = total - F.col("sum_state_and_local")
    elif measure == "net_all_tax":
        amount = total - F.col("sum_state_and_local") - F.col("sum_real_estate")
    else:
        raise ValueError(f"unknown income measure {measure!r}; use one of {INCOME_MEASURE_NAMES}")
    return safe_ratio(amount * F.lit(scale), F.col("returns"))


def zip_income(
    income: DataFrame, measure: str, alias: str, keys: Sequence[str] = ("zipcode", "state")
) -> DataFrame:
    """``keys`` plus one income-per-return measure named ``alias``."""
    return income_sums(income, keys).select(*keys, income_measure(measure).alias(alias))


def zip_means(
    listings: DataFrame, columns: dict[str, str], keys: Sequence[str] = ("zipcode",)
) -> DataFrame:
    """Means per key of listing columns, ``{output name: input column}``; nulls skipped."""
    return listings.groupBy(*keys).agg(*[F.avg(src).alias(name) for name, src in columns.items()])


def zip_price(listings: DataFrame, column: str = "median_listing_price", alias: str = "avg_median_listing_price",
              keys: Sequence[str] = ("zipcode",)) -> DataFrame:
    """Mean of one listing column per ZIP."""
    return zip_means(listings, {alias: column}, keys)


def income_vs_price(
    income: DataFrame,
    listings: DataFrame,
    measure: str,
    income_alias: str,
    price_column: str = "median_listing_price",
    price_alias: str = "avg_median_listing_price",
    with_diff: bool = True,
    keys: Sequence[str] = ("zipcode",),
) -> DataFrame:
    """Matched ZIPs with an income measure, a mean listing column and their gap.

    Income is per ``(*keys, state)``, the listing mean per ``keys``; the inner
    join keeps ZIPs present on both sides.  ``diff`` is income minus price.
    """
    inc = zip_income(income, measure, income_alias, keys=(*keys, "state"))
    price = zip_price(listings, price_column, price_alias, keys=keys)
    joined = inc.join(price, list(keys), "inner").select(*keys, "state", income_alias, price_alias)
    if with_diff:
        joined = joined.withColumn("diff", F.col(income_alias) - F.col(price_alias))
    return joined
