"""Price indexes, robust lines, phases and penalties against plain computations."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from hearth.operators.phases import LEAST_POINTS, PHASE_COST, best_phases
from hearth.operators.price_index import price_index
from hearth.operators.quantiles import weighted_quantiles
from hearth.operators.robust_line import REACH, robust_line
from hearth.plans import prices
from hearth.sources import read_table
from tests.compare import data_dir

PRICES = "region string, place string, month int, price double"


def _index(spark, rows):
    found = price_index(spark.createDataFrame(rows, PRICES).repartition(5)).collect()
    return {(r["region"], r["month"]): (r["places"], r["price_index"]) for r in found}


def _least_squares(rows):
    """Month effects of one region by a dense least-squares fit of all place and month columns."""
    places, months = (sorted({r[i] for r in rows}) for i in (1, 2))
    design = np.zeros((len(rows), len(places) + len(months)))
    for i, (_, place, month, _) in enumerate(rows):
        design[i, places.index(place)] = design[i, len(places) + months.index(month)] = 1
    effects = np.linalg.lstsq(design, np.log([r[3] for r in rows]), rcond=None)[0][len(places) :]
    return dict(zip(months, 100 * np.exp(effects - effects[0]), strict=True))


def test_index_equals_least_squares_and_ignores_late_starters(spark):
    rng = np.random.default_rng(1)
    rows = [("a", f"z{z}", 201800 + m, float(1e5 * (z + 1) * 1.01**m * rng.uniform(0.9, 1.1)))
            for z in range(12) for m in range(1, 13) if rng.random() < 0.7 for _ in range(1 + (z == m))]
    found = _index(spark, [*rows, ("b", "z1", 201805, 5.0)])
    expected = _least_squares(rows)
    assert all(math.isclose(found["a", m][1], v, rel_tol=1e-9) for m, v in expected.items()) and found["b", 201805] == (1, 100.0)
    assert all(found["a", m][0] == len({r[1] for r in rows if r[2] == m}) for m in expected)
    # A very dear place that appears in one month only moves nothing, and nor does scaling one place's prices.
    again = _index(spark, [(r, p, m, v * (7 if p == "z3" else 1)) for r, p, m, v in rows] + [("a", "late", 201811, 9e9)])
    assert all(math.isclose(again["a", m][1], v, rel_tol=1e-9) for m, v in expected.items())


def test_months_without_a_link_have_no_index(spark):
    rows = [("a", "x", 1, 10.0), ("a", "x", 2, 20.0), ("a", "y", 3, 5.0), ("a", "y", 4, 5.0), ("a", "z", 4, 1.0)]
    found = _index(spark, rows)
    assert [found["a", m][1] and round(found["a", m][1], 9) for m in (1, 2, 3, 4)] == [100, 200, None, None]
    assert _index(spark, []) == {}


def test_quantiles_equal_a_sort(spark):
    rng = np.random.default_rng(2)
    rows = [(k, float(rng.choice([-5, 0, 1, 99, 100, 100.5, 101, 5000 + rng.integers(9)])), float(rng.choice([0.5, 1, 3]))) for k in "ab" for _ in range(300)]
    rows.append(("c", 7.0, 2.0))
    shares = {"low": 0.25, "mid": 0.5, "high": 0.75, "all": 1.0}
    for row in weighted_quantiles(spark.createDataFrame(rows, "k string, v double, w double"), ["k"], "v", "w", shares).collect():
        own = sorted((v, w) for k, v, w in rows if k == row["k"])
        upto = list(itertools.accumulate(w for _, w in own))
        assert row["total"] == upto[-1]
        assert all(row[name] == next(v for (v, _), u in zip(own, upto, strict=True) if u >= share * upto[-1]) for name, share in shares.items())


def _points(seed, n, wild):
    rng = np.random.default_rng(seed)
    x = rng.uniform(3e4, 9e4, n)
    y = 5e4 + 4 * x + rng.normal(0, 2e4, n)
    y[:wild] *= rng.uniform(2, 20, wild)
    return [(float(a), float(b)) for a, b in zip(x, y, strict=True)]


@pytest.mark.parametrize(("n", "wild"), [(40, 0), (60, 5), (200, 60), (12, 5), (5, 1)])
def test_robust_line_is_the_minimum(spark, n, wild):
    points = _points(n, n, wild)
    a, b, s = robust_line(spark.createDataFrame(points, "x double, y double").coalesce(1), "x", "y")
    x, y = np.array(points).T

    def loss(a, b, s):
        z = np.abs(y - a - b * x) / s
        return np.mean(s + s * np.where(z <= REACH, z * z, 2 * REACH * z - REACH * REACH))

    # The loss is convex, so a point that no small step in any direction improves is the minimum.
    steps = [(da * y.std(), db * y.std() / x.std(), ds * y.std()) for da, db, ds in itertools.product((-1e-4, 0, 1e-4), repeat=3)]
    centred = [(a + da - db * x.mean(), b + db, s + ds) for da, db, ds in steps]
    assert s > 0 and all(loss(a, b, s) <= loss(*p) * (1 + 1e-12) for p in centred if p[2] > 0)


def test_a_wild_point_cannot_bend_the_line(spark):
    points = _points(7, 50, 0)
    lines = [robust_line(spark.createDataFrame([*points, (6e4, y)], "x double, y double").coalesce(1), "x", "y") for y in (5e6, 5e9)]
    assert all(math.isclose(p, q, rel_tol=1e-6) for p, q in zip(*lines, strict=True))
    flat = robust_line(spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (1.0, 3.0)], "x double, y double"), "x", "y")
    assert flat[1] == 0 and math.isclose(flat[0], 3, rel_tol=1e-6)
    assert robust_line(spark.createDataFrame([(1.0, 2.0)], "x double, y double"), "x", "y") == (2.0, 0.0, 0.0)


def _every_cut(at, values):
    """The best of all possible cuts: lowest cost, then fewest phases, then earliest cuts."""
    n, best = len(at), None
    for k in range(n // LEAST_POINTS if n >= 2 * LEAST_POINTS else 1):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if n >= 2 * LEAST_POINTS and min(np.diff(edges)) < LEAST_POINTS:
                continue
            cost = 0.0
            for i, j in itertools.pairwise(edges):
                fit = np.polyfit(at[i:j], values[i:j], 1) if j - i > 1 else [0, values[i]]
                cost += PHASE_COST + float(((values[i:j] - np.polyval(fit, at[i:j])) ** 2).sum())
            best = min(best or (math.inf,), (round(cost, 9), k, cuts))
    return [0, *best[2], n]


@pytest.mark.parametrize("n", [1, 2, 7, 11, 12, 19, 25])
def test_phases_are_the_cheapest_cut(n):
    rng = np.random.default_rng(n)
    for turn in (n // 2, n // 3, n):
        at = np.cumsum(rng.integers(1, 3, n)).astype(float)
        values = 12 + np.where(np.arange(n) < turn, 0.02 * at, 0.5 - 0.03 * at) + rng.normal(0, 0.02, n)
        found = best_phases(at, values)
        assert [f[0] for f in found] + [n] == _every_cut(at, values)
    level = best_phases(np.arange(30.0), np.full(30, 5.0))
    assert level == [(0, 29, 0.0)]


def test_phases_of_a_table(spark):
    listings = read_table(spark, data_dir("odd"), "inventory_zip")
    found = prices.zip_price_phases(listings).collect()
    months = {(r["zipcode"], r["date_col"]) for r in listings.where("median_listing_price > 0").collect()}
    assert sum(r["months"] for r in found) == len(months)
    assert all((r["growth"] is None) == (r["months"] == 1) for r in found)
    for r in found:
        assert r["months"] == sum(z == r["zipcode"] and r["first_month"] <= m <= r["last_month"] for z, m in months)


def test_forecasts_follow_a_common_trend_and_look_at_nothing_later(spark):
    rows = [(y * 100 + m, f"z{z}", 1e5 * (z + 1) * 1.05 ** (y - 2010)) for z in range(5) for y in range(2010, 2016) for m in (1, 7)]
    table = spark.createDataFrame(rows, "date_col int, zipcode string, median_listing_price double")
    found = prices.forecast_zip_prices(table).collect()
    assert len(found) == 5 * 6 and all(math.isclose(r["forecast"], r["actual"], rel_tol=1e-9) for r in found if 2011 < r["year"] < 2016)
    early = {tuple(r)[:3] for r in prices.forecast_zip_prices(table.where("date_col < 201300")).collect()}
    assert early == {tuple(r)[:3] for r in found if r["year"] <= 2013}
