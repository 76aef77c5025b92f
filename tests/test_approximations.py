"""Approximate profiles stay within their stated error of the exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hearth.plans import profiles
from hearth.schemas import LISTING_MEASURES
from hearth.sources import read_table
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_state_zip_counts_within_five_percent(spark, scale):
    income = read_table(spark, data_dir(scale), "agi_zip")
    exact = {r["state"]: r["n"] for r in income.groupBy("state").agg(F.count_distinct("zipcode").alias("n")).collect()}
    approx = {r["state"]: r["approx_zips"] for r in profiles.approx_state_zip_counts(income).collect()}
    assert set(approx) == set(exact)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_quartiles_rank_error(spark, scale):
    listings = read_table(spark, data_dir(scale), "inventory_zip")
    result = {r["column_name"]: r for r in profiles.approx_listing_percentiles(listings).collect()}
    assert set(result) == set(LISTING_MEASURES)
    for column in LISTING_MEASURES:
        values = sorted(v[0] for v in listings.select(column).collect() if v[0] is not None)
        n = len(values)
        row = result[column]
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            got = row[name]
            low = sum(1 for v in values if v < got)
            high = sum(1 for v in values if v <= got)
            # some rank of the returned value lies within 0.01 * n of q * n
            assert low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1, (column, name)
            assert got in values or math.isnan(got)
