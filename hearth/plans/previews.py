"""Small looks at the data: joined rows, a state's ZIPs and listings, a bounded cross product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth import defaults
from hearth.operators.ranking import asc, first_rows
from hearth.sources import income_rows, listing_rows


def joined_preview(
    agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR, n: int = 5
) -> DataFrame:
    """First ``n`` income-bracket x listing-month pairs of the same ZIP, in column order.

    Pairs sort by the income columns first, so only the first ``n`` income
    rows that have a listing ZIP can start a result pair.  Those ``n`` rows
    are found with a distributed top-k and joined to the
    listings of their ZIPs; the pairs of the whole many-to-many join are
    never built.
    """
    income = income_rows(agi_zip, year).select("zipcode", "state", "agi_stub", "total_income")
    listings = listing_rows(inventory_zip, year).select("zipcode", "active_listing_count", "avg_listing_price")
    listed_zips = listings.select("zipcode").distinct()
    head_income = first_rows(
        income.join(listed_zips, "zipcode", "left_semi"),
        asc("zipcode", "state", "agi_stub", "total_income"),
        n,
    )
    pairs = listings.join(head_income, "zipcode", "inner")
    cols = ["zipcode", "state", "agi_stub", "total_income", "active_listing_count", "avg_listing_price"]
    return first_rows(pairs.select(*cols), asc(*cols), n)


def cross_preview(
    agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR, n: int = 5
) -> DataFrame:
    """Every pairing of the first ``n`` income rows with the first ``n`` listing rows.

    Both sides are cut to ``n`` rows (ordered by all their columns) before
    pairing, so the product has at most ``n * n`` rows whatever the data size.
    """
    income = income_rows(agi_zip, year)
    listings = listing_rows(inventory_zip, year)
    head_income = first_rows(income, asc(*income.columns), n).select(
        "zipcode", "state", "agi_stub", "total_income"
    )
    head_listings = first_rows(listings, asc(*listings.columns), n).select(
        F.col("zipcode").alias("listing_zipcode"), "active_listing_count", "avg_listing_price"
    )
    return head_income.crossJoin(head_listings)


def state_zipcodes(
    agi_zip: DataFrame, state: str = defaults.PREVIEW_STATE, year: int = defaults.YEAR, n: int = 10
) -> DataFrame:
    """The ``n`` smallest distinct ZIPs with income rows of ``state``."""
    zips = income_rows(agi_zip, year).where(F.col("state") == F.lit(state)).select("zipcode").distinct()
    return first_rows(zips, asc("zipcode"), n)


def state_listings(
    agi_zip: DataFrame,
    inventory_zip: DataFrame,
    state: str = defaults.PREVIEW_STATE,
    year: int = defaults.YEAR,
    n: int = 10,
) -> DataFrame:
    """First ``n`` listing rows of ZIPs that have income rows of ``state``.

    A semi join: each listing row appears once however many income rows its
    ZIP has, and repeated listing rows stay.
    """
    state_zips = income_rows(agi_zip, year).where(F.col("state") == F.lit(state)).select("zipcode").distinct()
    rows = listing_rows(inventory_zip, year).join(state_zips, "zipcode", "left_semi")
    cols = ["zipcode", "active_listing_count", "avg_listing_price"]
    return first_rows(rows.select(*cols), asc(*cols), n)
