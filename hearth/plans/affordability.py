"""Whole affordability tables: every ZIP and state, all income measures at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth import defaults
from hearth.functions import safe_ratio
from hearth.operators.measures import income_measure, income_sums, income_vs_price, zip_price
from hearth.operators.ranking import asc, first_rows
from hearth.sources import income_rows, listing_rows

_MEASURES = {"gross_income": "gross", "net_income_tax": "net_income_tax", "net_all_tax": "net_all_tax"}
_YEARS = {"years_gross": "gross_income", "years_income_tax": "net_income_tax", "years_all_tax": "net_all_tax"}


def zip_income_measures(agi_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Per (ZIP, state): returns and the three income-per-return measures, from one aggregate."""
    sums = income_sums(income_rows(agi_zip, year))
    return sums.select(
        "zipcode", "state", "returns", *[income_measure(m).alias(name) for name, m in _MEASURES.items()]
    )


def zip_affordability_table(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Matched ZIPs: income measures, mean median price, and years of each income to pay it."""
    measures = zip_income_measures(agi_zip, year).drop("returns")
    price = zip_price(listing_rows(inventory_zip, year))
    joined = measures.join(price, "zipcode", "inner")
    return joined.select(
        "zipcode", "state", *_MEASURES, "avg_median_listing_price",
        *[safe_ratio(F.col("avg_median_listing_price"), F.col(src)).alias(name) for name, src in _YEARS.items()],
    )


def state_affordability_table(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Per state: matched ZIPs, mean income measures, mean price and years (ratios of means)."""
    zips = zip_affordability_table(agi_zip, inventory_zip, year)
    means = zips.groupBy("state").agg(
        F.count(F.lit(1)).alias("matched_zips"),
        F.avg("gross_income").alias("mean_gross"),
        F.avg("net_income_tax").alias("mean_income_tax"),
        F.avg("net_all_tax").alias("mean_all_tax"),
        F.avg("avg_median_listing_price").alias("mean_price"),
    )
    return means.select(
        "*",
        safe_ratio(F.col("mean_price"), F.col("mean_gross")).alias("years_gross"),
        safe_ratio(F.col("mean_price"), F.col("mean_income_tax")).alias("years_income_tax"),
        safe_ratio(F.col("mean_price"), F.col("mean_all_tax")).alias("years_all_tax"),
    )


def price_features(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Per matched (ZIP, state): income after income taxes, mean median price and their gap."""
    return income_vs_price(income_rows(agi_zip, year), listing_rows(inventory_zip, year),
                           "net_income_tax", "post_tax_income")


def price_per_sq_ft_features(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Per matched (ZIP, state): income after income taxes and mean median price per square foot."""
    return income_vs_price(income_rows(agi_zip, year), listing_rows(inventory_zip, year),
                           "net_income_tax", "post_tax_income", price_column="median_per_sq_ft",
                           price_alias="avg_median_per_sq_ft", with_diff=False)


def state_income_vs_price(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Per state: mean post-tax income, mean price and mean gap over matched ZIPs (scatter data)."""
    per_state = price_features(agi_zip, inventory_zip, year).groupBy("state").agg(
        F.avg("post_tax_income").alias("avg_post_tax_income"),
        F.avg("avg_median_listing_price").alias("avg_median_listing_price"),
        F.avg("diff").alias("avg_diff"),
    )
    return first_rows(per_state, asc("avg_diff", "state"), None)


def zip_match_coverage(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR) -> DataFrame:
    """Per state: ZIPs with income, ZIPs also with listings; plus one row of listing-only ZIPs.

    Built from two key sets (distinct (ZIP, state) of income, distinct ZIPs of
    listings) and one full outer join on ZIP, so each ZIP is compared once.
    """
    income_keys = income_rows(agi_zip, year).select("zipcode", "state").distinct()
    listing_keys = listing_rows(inventory_zip, year).select("zipcode").distinct().withColumn("_listed", F.lit(True))
    both = income_keys.join(listing_keys, "zipcode", "full_outer")
    per_state = both.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("income_zips"),
        F.count_if(F.col("_listed").isNotNull()).alias("matched_zips"),
        F.lit(0).cast("long").alias("listing_only_zips"),
    )
    listing_only = both.where(F.col("state").isNull()).agg(
        F.lit(None).cast("string").alias("state"),
        F.lit(0).cast("long").alias("income_zips"),
        F.lit(0).cast("long").alias("matched_zips"),
        F.count(F.lit(1)).alias("listing_only_zips"),
    )
    return per_state.unionByName(listing_only)
