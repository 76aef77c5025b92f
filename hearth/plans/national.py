"""National rankings of ZIPs and states by income, price and their gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth import defaults
from hearth.functions import safe_ratio
from hearth.operators.measures import income_vs_price, zip_means
from hearth.operators.ranking import asc, desc, first_rows
from hearth.sources import income_rows, listing_rows, listing_year_rows

_TOTAL_COLUMNS = {
    "sum_n1": "n1",
    "total_income": "total_income",
    "sum_state_and_local": "state_and_local",
    "sum_real_estate": "real_estate",
    "sum_num_paid": "num_paid",
    "sum_paid_amount": "paid_amount",
}


def most_expensive_states(
    agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR, k: int | None = 5
) -> DataFrame:
    """States by mean ``avg_listing_price`` over the bracket x month join, highest first.

    In that join each listing row counts once per income row of its ZIP.
    Instead of building the pairs, each side is reduced first: ``w`` income
    rows per (ZIP, state), and the price sum ``s`` and non-null count ``c``
    per ZIP.  The mean over pairs is then ``sum(w * s) / sum(w * c)``.
    """
    weights = income_rows(agi_zip, year).groupBy("zipcode", "state").agg(F.count(F.lit(1)).alias("w"))
    prices = listing_rows(inventory_zip, year).groupBy("zipcode").agg(
        F.sum("avg_listing_price").alias("s"), F.count("avg_listing_price").alias("c")
    )
    per_state = weights.join(prices, "zipcode", "inner").groupBy("state").agg(
        safe_ratio(F.sum(F.col("w") * F.col("s")), F.sum(F.col("w") * F.col("c"))).alias("avg_state_price")
    )
    return first_rows(per_state, desc("avg_state_price") + asc("state"), k)


def _income_totals(income: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(src).alias(name) for name, src in _TOTAL_COLUMNS.items()]
    totals = income.groupBy(*keys).agg(*sums, F.avg("agi_stub").alias("avg_agi_stub"))
    return totals.select(*keys, "sum_n1", "avg_agi_stub", *list(_TOTAL_COLUMNS)[1:])


def zip_income_totals(agi_zip: DataFrame, year: int = defaults.YEAR, k: int | None = 10) -> DataFrame:
    """Per ZIP: summed income-tax measures and the mean bracket; largest total income first."""
    totals = _income_totals(income_rows(agi_zip, year), ["zipcode"])
    return first_rows(totals, desc("total_income") + asc("zipcode"), k)


def zip_state_income_totals(agi_zip: DataFrame, year: int = defaults.YEAR, k: int | None = 10) -> DataFrame:
    """``zip_income_totals`` per (ZIP, state); largest total income first."""
    totals = _income_totals(income_rows(agi_zip, year), ["zipcode", "state"])
    return first_rows(totals, desc("total_income") + asc("zipcode", "state"), k)


LISTING_MEAN_COLUMNS = {
    "avg_median_listing_price": "median_listing_price",
    "avg_active_listing_count": "active_listing_count",
    "avg_median_per_sq_ft": "median_per_sq_ft",
    "avg_avg_listing_price": "avg_listing_price",
}


def zip_listing_means_table(inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Per ZIP, means of four monthly listing measures over the year."""
    return zip_means(listing_rows(inventory_zip, year), LISTING_MEAN_COLUMNS)


def zip_listing_means(inventory_zip: DataFrame, year: int = defaults.YEAR, k: int | None = 5) -> DataFrame:
    """``zip_listing_means_table`` ranked by mean median price, highest first."""
    return first_rows(
        zip_listing_means_table(inventory_zip, year), desc("avg_median_listing_price") + asc("zipcode"), k
    )


def _gap(agi_zip: DataFrame, inventory_zip: DataFrame, year: int, measure: str, alias: str) -> DataFrame:
    """Matched ZIPs of one year with an income measure, the mean median price and their gap."""
    return income_vs_price(income_rows(agi_zip, year), listing_rows(inventory_zip, year), measure, alias)


def zip_gross_gap(
    agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR, k: int | None = 10
) -> DataFrame:
    """ZIPs where gross income per return falls furthest below the mean median price."""
    gaps = _gap(agi_zip, inventory_zip, year, "gross", "avg_income")
    return first_rows(gaps, asc("diff", "zipcode", "state"), k)


def gross_gap_table(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Every matched ZIP's gross income per return against its mean median price, by gap."""
    return zip_gross_gap(agi_zip, inventory_zip, year, k=None)


def zip_post_tax_gap(
    agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR, k: int | None = 10
) -> DataFrame:
    """ZIPs where income after income and property taxes falls furthest below the price."""
    gaps = _gap(agi_zip, inventory_zip, year, "net_all_tax", "post_tax_income")
    return first_rows(gaps, asc("diff", "zipcode", "state"), k)


def _state_gap_means(zip_gaps: DataFrame, income_col: str) -> DataFrame:
    return zip_gaps.groupBy("state").agg(
        F.avg(income_col).alias("a"), F.avg("avg_median_listing_price").alias("m"), F.avg("diff").alias("diff")
    )


def state_post_tax_gap(
    agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR, k: int | None = 10
) -> DataFrame:
    """States by the unweighted mean ZIP gap (income after all taxes minus price), lowest first."""
    means = _state_gap_means(_gap(agi_zip, inventory_zip, year, "net_all_tax", "post_tax_income"), "post_tax_income")
    out = means.select(
        "state",
        F.col("a").alias("avg_post_tax_income"),
        F.col("m").alias("avg_median_listing_price"),
        F.col("diff").alias("avg_diff"),
    )
    return first_rows(out, asc("avg_diff", "state"), k)


def state_years_to_buy(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Per state: mean post-tax income ``a``, mean ZIP price ``m``, mean gap and ``years`` = m / a.

    ``years`` is a ratio of unweighted means over the state's matched ZIPs,
    not a mean of ZIP ratios.
    """
    means = _state_gap_means(_gap(agi_zip, inventory_zip, year, "net_all_tax", "post_tax_income"), "post_tax_income")
    return means.withColumn("years", safe_ratio(F.col("m"), F.col("a")))


def least_affordable_states(
    agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR, k: int | None = 10
) -> DataFrame:
    """States needing the most years of post-tax income to pay the mean price."""
    return first_rows(state_years_to_buy(agi_zip, inventory_zip, year), desc("years") + asc("state"), k)


def most_affordable_states(
    agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR, k: int | None = 10
) -> DataFrame:
    """States needing the fewest years of post-tax income to pay the mean price."""
    return first_rows(state_years_to_buy(agi_zip, inventory_zip, year), asc("years", "state"), k)


def state_years_to_buy_by_year(agi_zip: DataFrame, inventory_zip: DataFrame) -> DataFrame:
    """``state_years_to_buy`` for every year with both income and listing rows, in one pass.

    Income of tax year Y meets listings of months Y01..Y12 only: the year is
    part of both aggregation keys and of the join key.
    """
    income = agi_zip.withColumnRenamed("tax_year", "year")
    listings = listing_year_rows(inventory_zip)
    gaps = income_vs_price(income, listings, "net_all_tax", "post_tax_income", keys=("year", "zipcode"))
    per_state = gaps.groupBy("year", "state").agg(
        F.avg("post_tax_income").alias("a"), F.avg("avg_median_listing_price").alias("m"), F.avg("diff").alias("diff")
    )
    return per_state.withColumn("years", safe_ratio(F.col("m"), F.col("a")))


def zip_price_trend(inventory_zip: DataFrame) -> DataFrame:
    """Per ZIP and calendar year: mean median listing price and its change from the year before.

    ``change`` and ``change_pct`` compare with the immediately preceding
    year and are null when that year has no listing rows for the ZIP (or
    its mean is null or zero for the percentage).
    """
    yearly = listing_year_rows(inventory_zip).groupBy("zipcode", "year").agg(
        F.avg("median_listing_price").alias("avg_median_listing_price"))
    previous = yearly.select(
        "zipcode", (F.col("year") + 1).alias("year"), F.col("avg_median_listing_price").alias("_previous"))
    joined = yearly.join(previous, ["zipcode", "year"], "left")
    change = F.col("avg_median_listing_price") - F.col("_previous")
    return joined.select(
        "zipcode", "year", "avg_median_listing_price", change.alias("change"),
        safe_ratio(change * F.lit(100), F.col("_previous")).alias("change_pct"),
    )


def state_price_trend(agi_zip: DataFrame, inventory_zip: DataFrame) -> DataFrame:
    """Per state and year: mean of its ZIPs' yearly mean median price, and the change from the year before.

    A ZIP belongs to the states it has income rows for in that tax year (a
    ZIP under two states counts in both), so prices and states are matched
    within the same year, as in ``state_years_to_buy_by_year``.
    """
    yearly = listing_year_rows(inventory_zip).groupBy("year", "zipcode").agg(
        F.avg("median_listing_price").alias("zip_price"))
    states = agi_zip.select(F.col("tax_year").alias("year"), "zipcode", "state").distinct()
    per_state = yearly.join(states, ["year", "zipcode"], "inner").groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("matched_zips"), F.avg("zip_price").alias("avg_price"))
    previous = per_state.select("state", (F.col("year") + 1).alias("year"), F.col("avg_price").alias("_previous"))
    change = F.col("avg_price") - F.col("_previous")
    return per_state.join(previous, ["state", "year"], "left").select(
        "state", "year", "matched_zips", "avg_price", change.alias("change"),
        safe_ratio(change * F.lit(100), F.col("_previous")).alias("change_pct"),
    )
