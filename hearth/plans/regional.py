"""Analyses within a ZIP range (California by default) and by income bracket.

The range test runs on the stored 5-character ZIP text, so it reaches the
parquet scans of both tables as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth import defaults
from hearth.functions import safe_ratio, zip_in_range
from hearth.operators import brackets
from hearth.operators.measures import income_vs_price, zip_means
from hearth.operators.ranking import asc, desc, first_rows
from hearth.plans.national import LISTING_MEAN_COLUMNS
from hearth.schemas import INCOME_COLUMNS
from hearth.sources import income_rows, listing_rows

CA = (defaults.CA_ZIP_LOW, defaults.CA_ZIP_HIGH)


def _in_range(df: DataFrame, zips: tuple[str, str]) -> DataFrame:
    return df.where(zip_in_range(F.col("zipcode"), *zips))


def region_income(agi_zip: DataFrame, year: int = defaults.YEAR, zips: tuple[str, str] = CA) -> DataFrame:
    """Income rows of one year within a ZIP range."""
    return _in_range(income_rows(agi_zip, year), zips)


def region_listings(inventory_zip: DataFrame, year: int = defaults.YEAR, zips: tuple[str, str] = CA) -> DataFrame:
    """Listing rows of one year within a ZIP range."""
    return _in_range(listing_rows(inventory_zip, year), zips)


def region_gross_gap(
    agi_zip: DataFrame, inventory_zip: DataFrame, zips: tuple[str, str] = CA,
    year: int = defaults.YEAR, k: int | None = 10,
) -> DataFrame:
    """Within the range, ZIPs whose gross income per return falls furthest below the price."""
    gaps = income_vs_price(region_income(agi_zip, year, zips), region_listings(inventory_zip, year, zips),
                           "gross", "avg_income")
    return first_rows(gaps, asc("diff", "zipcode", "state"), k)


def region_years_to_buy(
    agi_zip: DataFrame, inventory_zip: DataFrame, zips: tuple[str, str] = CA,
    year: int = defaults.YEAR, k: int | None = 10,
) -> DataFrame:
    """Within the range, ZIPs by years of income after income taxes needed to pay the price."""
    gaps = income_vs_price(region_income(agi_zip, year, zips), region_listings(inventory_zip, year, zips),
                           "net_income_tax", "post_tax_income")
    out = gaps.withColumn("years", safe_ratio(F.col("avg_median_listing_price"), F.col("post_tax_income")))
    return first_rows(out, desc("years") + asc("zipcode", "state"), k)


def bracket_zips(
    agi_zip: DataFrame, bracket: int, zips: tuple[str, str] = CA, year: int = defaults.YEAR, k: int | None = 5
) -> DataFrame:
    """Income rows of one bracket within the range, most returns first."""
    rows = region_income(agi_zip, year, zips).where(F.col("agi_stub") == F.lit(bracket)).select(*INCOME_COLUMNS)
    others = [c for c in INCOME_COLUMNS if c != "n1"]
    return first_rows(rows, desc("n1") + asc(*others), k)


def top_bracket_zips(agi_zip: DataFrame, zips: tuple[str, str] = CA, bracket: int = defaults.HIGH_BRACKET,
                     year: int = defaults.YEAR, k: int | None = 5) -> DataFrame:
    """Highest-bracket income rows within the range with the most returns."""
    return bracket_zips(agi_zip, bracket, zips, year, k)


def bottom_bracket_zips(agi_zip: DataFrame, zips: tuple[str, str] = CA, bracket: int = defaults.LOW_BRACKET,
                        year: int = defaults.YEAR, k: int | None = 5) -> DataFrame:
    """Lowest-bracket income rows within the range with the most returns."""
    return bracket_zips(agi_zip, bracket, zips, year, k)


def bracket_share(agi_zip: DataFrame, zips: tuple[str, str] = CA, bracket: int = defaults.LOW_BRACKET,
                  year: int = defaults.YEAR, k: int | None = 5) -> DataFrame:
    """Within the range, ZIPs by the share of their returns in one bracket."""
    shares = brackets.bracket_rows_with_share(region_income(agi_zip, year, zips), bracket)
    return first_rows(shares, desc("percentage") + asc("zipcode", "n1"), k)


def bracket_disparity_table(agi_zip: DataFrame, zips: tuple[str, str] = CA, low: int = defaults.LOW_BRACKET,
                            high: int = defaults.HIGH_BRACKET, year: int = defaults.YEAR) -> DataFrame:
    """Every ZIP of the range with both brackets: shares of returns and their gap."""
    return brackets.bracket_disparity(region_income(agi_zip, year, zips), low, high)


def bracket_disparity(agi_zip: DataFrame, zips: tuple[str, str] = CA, low: int = defaults.LOW_BRACKET,
                      high: int = defaults.HIGH_BRACKET, year: int = defaults.YEAR, k: int | None = 10) -> DataFrame:
    """Within the range, ZIPs where the top bracket's share most exceeds the bottom's."""
    return first_rows(bracket_disparity_table(agi_zip, zips, low, high, year), desc("diff") + asc("zipcode"), k)


def disparity_with_prices(
    agi_zip: DataFrame, inventory_zip: DataFrame, zips: tuple[str, str] = CA, low: int = defaults.LOW_BRACKET,
    high: int = defaults.HIGH_BRACKET, year: int = defaults.YEAR, k: int | None = 10,
) -> DataFrame:
    """Bracket disparity beside four mean listing measures, highest top-bracket share first."""
    disparity = bracket_disparity_table(agi_zip, zips, low, high, year)
    names = dict(zip(["med", "act", "med_sq", "avg_l"], LISTING_MEAN_COLUMNS.values()))
    means = zip_means(region_listings(inventory_zip, year, zips), names)
    joined = disparity.join(means, "zipcode", "inner").select(
        "zipcode", "total_n1", "percentage_low", "percentage_high", "diff", *names
    )
    return first_rows(joined, desc("percentage_high") + asc("zipcode"), k)


def zip_bracket_shares(agi_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Every ZIP's share of returns in each bracket present, nationwide."""
    return brackets.bracket_shares(income_rows(agi_zip, year)).select("zipcode", "agi_stub", "n1", "percentage")


def bracket_share_by_year(agi_zip: DataFrame) -> DataFrame:
    """Every tax year, ZIP and bracket present: summed returns and percentage of the ZIP's returns that year."""
    per_bracket = agi_zip.groupBy("tax_year", "zipcode", "agi_stub").agg(F.sum("n1").alias("n1"))
    total = F.sum("n1").over(Window.partitionBy("tax_year", "zipcode"))
    return per_bracket.select(
        "tax_year", "zipcode", "agi_stub", "n1", safe_ratio(F.lit(100) * F.col("n1"), total).alias("percentage"))


def state_bracket_mix(agi_zip: DataFrame) -> DataFrame:
    """Per state, tax year and bracket: summed returns and their percentage of the state's returns that year.

    Returns are summed per (state, year, bracket) with partial aggregation;
    the state-year total is a window over those few rows.
    """
    per_bracket = agi_zip.groupBy("state", "tax_year", "agi_stub").agg(F.sum("n1").alias("n1"))
    total = F.sum("n1").over(Window.partitionBy("state", "tax_year"))
    return per_bracket.select(
        "state", "tax_year", "agi_stub", "n1", safe_ratio(F.lit(100) * F.col("n1"), total).alias("percentage"))


def state_bracket_mix_trend(agi_zip: DataFrame) -> DataFrame:
    """Per state, bracket and tax year: the percentage of returns and its change from the calendar year before.

    ``change`` is null where the year before has no such row or no percentage.
    """
    mix = state_bracket_mix(agi_zip)
    year_before = Window.partitionBy("state", "agi_stub").orderBy("tax_year").rangeBetween(-1, -1)
    change = F.col("percentage") - F.first("percentage").over(year_before)
    return mix.select("state", "agi_stub", "tax_year", "percentage", change.alias("change"))
