"""Listing prices over time: state indexes and quartiles, phases and forecasts per ZIP."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions import safe_ratio
from hearth.operators.measures import zip_price
from hearth.operators.phases import best_phases
from hearth.operators.price_index import price_index
from hearth.operators.quantiles import weighted_quantiles
from hearth.sources import listing_year_rows


def _with_states(agi_zip: DataFrame, listings: DataFrame) -> DataFrame:
    """Listing rows once per state that their ZIP has in the income table, in any year."""
    return listings.join(agi_zip.select("zipcode", "state").distinct(), "zipcode")


def state_price_index(agi_zip: DataFrame, inventory_zip: DataFrame) -> DataFrame:
    """Each state's monthly price index, which does not move merely because other ZIPs are listed."""
    rows = _with_states(agi_zip, inventory_zip.where("median_listing_price > 0").select("zipcode", "date_col", "median_listing_price"))
    found = price_index(rows.select(F.col("state").alias("region"), F.col("zipcode").alias("place"), F.col("date_col").alias("month"),
                                    F.col("median_listing_price").alias("price")))
    return found.select(F.col("region").alias("state"), F.col("month").alias("date_col"), F.col("places").alias("zips"), "price_index")


def state_price_quartiles(agi_zip: DataFrame, inventory_zip: DataFrame) -> DataFrame:
    """What cheap, typical and dear homes cost per state and year, each home for sale counted once a month."""
    rows = listing_year_rows(inventory_zip).where("median_listing_price IS NOT NULL AND active_listing_count > 0")
    rows = _with_states(agi_zip, rows.select("zipcode", "year", "median_listing_price", "active_listing_count"))
    found = weighted_quantiles(rows, ["state", "year"], "median_listing_price", "active_listing_count",
                               {"p25": 0.25, "p50": 0.5, "p75": 0.75}, total="homes")
    return found.select("state", "year", "homes", "p25", "p50", "p75")


_PHASES = "zipcode string, first_month int, last_month int, months long, growth double"


def _phases(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Phases of one ZIP, which has one row per month."""
    table = table.sort_by("date_col")
    month = table["date_col"].to_numpy()
    found = best_phases((month // 100 * 12 + month % 100).astype(float), table["p"].to_numpy())
    first, last, growth = (np.array(x) for x in zip(*found, strict=True))
    return pa.table({"zipcode": [key[0].as_py()] * len(found), "first_month": pa.array(month[first], pa.int32()), "last_month": pa.array(month[last], pa.int32()),
                     "months": last - first + 1, "growth": pa.array(growth, mask=first == last)})


def zip_price_phases(inventory_zip: DataFrame) -> DataFrame:
    """Each ZIP's monthly prices cut into phases of steady growth or decline, as relative change per month."""
    monthly = inventory_zip.where("median_listing_price > 0").groupBy("zipcode", "date_col").agg(F.ln(F.avg("median_listing_price")).alias("p"))
    return monthly.groupBy("zipcode").applyInArrow(_phases, _PHASES)


def forecast_zip_prices(inventory_zip: DataFrame) -> DataFrame:
    """Every ZIP's expected price for the year after each of its yearly prices, beside the actual one.

    The expectation is the last price, moved on by the common growth of all ZIPs with a price
    in both of the last two years; it looks at nothing later.  With a single earlier year
    it is the last price itself.
    """
    prices = zip_price(listing_year_rows(inventory_zip), alias="price", keys=("zipcode", "year")).where("price IS NOT NULL")
    by_year = Window.partitionBy("zipcode").orderBy("year")
    series = prices.select("zipcode", "year", "price", *[
        F.when(step("year").over(by_year) == F.col("year") + by, step("price").over(by_year)).alias(name)
        for name, step, by in (("before", F.lag, -1), ("actual", F.lead, 1))])
    growth = series.where("before IS NOT NULL").groupBy("year").agg(safe_ratio(F.sum("price"), F.sum("before")).alias("growth"))
    return series.join(growth, "year", "left").select(
        "zipcode", (F.col("year") + 1).alias("year"), (F.col("price") * F.coalesce("growth", F.lit(1.0))).alias("forecast"), "actual")
