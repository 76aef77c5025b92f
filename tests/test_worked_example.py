"""A small hand-computed example that separates the income measures and weightings."""

from __future__ import annotations

import pytest

from hearth.plans import national, profiles, regional
from hearth.schemas import INCOME_TABLE, LISTING_TABLE

# Made-up income rows: zipcode, state, agi_stub, n1, total_income, state_and_local,
# real_estate, num_paid, paid_amount, taxable_amount (all 2018).
INCOME = [
    ("90001", "CA", 1, 80, 1600, 40, 20, 8, 60, 900),
    ("90001", "CA", 6, 20, 6400, 360, 180, 18, 540, 5500),
    ("96162", "CA", 1, 10, 200, 0, 0, 0, 0, 100),
    ("96162", "CA", 3, 10, 600, 20, 10, 4, 30, 450),
    ("96162", "CA", 6, 30, 14200, 980, 490, 28, 1470, 12000),
    ("90500", "CA", 1, 0, 0, 0, 0, 0, 0, 0),
    ("90500", "CA", 6, 10, 2500, 200, 100, 9, 300, 2100),
    ("10001", "NY", 1, 50, 1000, 50, 0, 5, 50, 500),
    ("10001", "NY", 6, 50, 11000, 950, 1000, 45, 1950, 9000),
    ("01001", "MA", 1, 0, 0, 0, 0, 0, 0, 0),
]
# Made-up listing rows: date_col, zipcode, median_listing_price, active_listing_count,
# median_per_sq_ft, median_sq_ft, avg_listing_price, total_listing_count.
LISTINGS = [
    (201801, "90001", 360000, 10, 300, 900, 400000, 12),
    (201812, "90001", 380000, 20, 320, 1200, 420000, 24),
    (201806, "96162", 2160000, 5, 900, 2400, 2500000, 6),
    (201806, "10001", 1000000, 40, 1250, 800, 1200000, 50),
    (201806, "01001", 200000, 8, 125, 1600, 210000, 9),
    (201806, "73301", 300000, 3, 150, 2000, 310000, 4),
]


@pytest.fixture(scope="module")
def tables(spark):
    income = spark.createDataFrame(
        [(z, s, a, *[float(v) for v in rest], 2018) for z, s, a, *rest in INCOME], INCOME_TABLE)
    listings = spark.createDataFrame(
        [(d, z, *[float(v) for v in rest]) for d, z, *rest in LISTINGS], LISTING_TABLE)
    return income, listings


def col(df, name):
    return [r[name] for r in df.collect()]


def test_most_expensive_states_keeps_join_weights(tables):
    rows = national.most_expensive_states(*tables).collect()
    assert [r["state"] for r in rows] == ["CA", "NY", "MA"]
    assert rows[0]["avg_state_price"] == pytest.approx(1305714.2857, rel=1e-9)
    assert rows[1]["avg_state_price"] == pytest.approx(1200000)
    assert rows[2]["avg_state_price"] == pytest.approx(210000)


def test_gaps_use_the_right_income_measure(tables):
    gross = national.zip_gross_gap(*tables).collect()
    assert [(r["zipcode"], r["diff"]) for r in gross] == [
        ("96162", -1860000.0), ("10001", -880000.0), ("90001", -290000.0), ("01001", None)]
    post = national.zip_post_tax_gap(*tables).collect()
    assert [(r["zipcode"], r["diff"]) for r in post] == [
        ("96162", -1890000.0), ("10001", -900000.0), ("90001", -296000.0), ("01001", None)]


def test_years_are_ratios_of_state_means(tables):
    least = national.least_affordable_states(*tables).collect()
    assert [r["state"] for r in least] == ["NY", "CA", "MA"]
    assert least[0]["years"] == pytest.approx(10)
    assert least[1]["years"] == pytest.approx(1265000 / 172000)
    assert least[2]["years"] is None
    most = national.most_affordable_states(*tables).collect()
    assert [r["state"] for r in most] == ["CA", "NY", "MA"]


def test_region_years_to_buy(tables):
    rows = regional.region_years_to_buy(*tables).collect()
    assert [r["zipcode"] for r in rows] == ["96162", "90001"]
    assert [r["years"] for r in rows] == pytest.approx([2160000 / 280000, 370000 / 76000])


def test_bracket_share_and_disparity(tables):
    income, listings = tables
    share = regional.bracket_share(income).collect()
    assert [(r["zipcode"], r["percentage"]) for r in share] == [("90001", 80.0), ("96162", 20.0), ("90500", 0.0)]
    disparity = regional.bracket_disparity(income).collect()
    assert [(r["zipcode"], r["total_n1"], r["percentage_low"], r["percentage_high"], r["diff"]) for r in disparity] == [
        ("90500", 10.0, 0.0, 100.0, 100.0), ("96162", 50.0, 20.0, 60.0, 40.0), ("90001", 100.0, 80.0, 20.0, -60.0)]
    with_prices = regional.disparity_with_prices(income, listings).collect()
    assert [(r["zipcode"], r["med"]) for r in with_prices] == [("96162", 2160000.0), ("90001", 370000.0)]


def test_ranges_are_numeric(tables):
    ranges = {r["column_name"]: (r["min_value"], r["max_value"]) for r in profiles.profile_listings(tables[1]).collect()}
    assert ranges["median_sq_ft"] == (800.0, 2400.0)


def test_shares_sum_to_one_hundred(tables):
    shares = regional.zip_bracket_shares(tables[0]).collect()
    totals = {}
    for r in shares:
        if r["percentage"] is not None:
            totals[r["zipcode"]] = totals.get(r["zipcode"], 0) + r["percentage"]
    assert all(t == pytest.approx(100) for t in totals.values())
    assert "01001" not in totals and "90500" in totals
