"""Run named analyses, each with its own year, ZIP range, state or brackets."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.plans import affordability, factors, incomes, modeling, national, previews, regional

# Analyses that take parameters, and the column that sums each one's rows up.
ANALYSES: dict[str, tuple[Callable[..., DataFrame], str | None]] = {
    "most_expensive_states": (national.most_expensive_states, "avg_state_price"),
    "zip_income_totals": (national.zip_income_totals, "total_income"),
    "zip_state_income_totals": (national.zip_state_income_totals, "total_income"),
    "zip_listing_means": (national.zip_listing_means, "avg_median_listing_price"),
    "zip_gross_gap": (national.zip_gross_gap, "diff"),
    "zip_post_tax_gap": (national.zip_post_tax_gap, "diff"),
    "state_post_tax_gap": (national.state_post_tax_gap, "avg_diff"),
    "least_affordable_states": (national.least_affordable_states, "years"),
    "most_affordable_states": (national.most_affordable_states, "years"),
    "region_gross_gap": (regional.region_gross_gap, "diff"),
    "region_years_to_buy": (regional.region_years_to_buy, "years"),
    "top_bracket_zips": (regional.top_bracket_zips, "n1"),
    "bottom_bracket_zips": (regional.bottom_bracket_zips, "n1"),
    "bracket_share": (regional.bracket_share, "percentage"),
    "bracket_disparity": (regional.bracket_disparity, "diff"),
    "disparity_with_prices": (regional.disparity_with_prices, "percentage_high"),
    "state_zipcodes": (previews.state_zipcodes, None),
    "state_listings": (previews.state_listings, None),
    "state_income_vs_price": (affordability.state_income_vs_price, "avg_diff"),
    "joined_preview": (previews.joined_preview, None),
    "cross_preview": (previews.cross_preview, None),
    "gross_gap_table": (national.gross_gap_table, "diff"),
    "price_features": (affordability.price_features, "diff"),
    "price_per_sq_ft_features": (affordability.price_per_sq_ft_features, "avg_median_per_sq_ft"),
    "zip_income_measures": (affordability.zip_income_measures, "gross_income"),
    "zip_affordability_table": (affordability.zip_affordability_table, "avg_median_listing_price"),
    "state_affordability_table": (affordability.state_affordability_table, "mean_price"),
    "zip_match_coverage": (affordability.zip_match_coverage, "matched_zips"),
    "zip_bracket_shares": (regional.zip_bracket_shares, "percentage"),
    "listings_within_reach": (incomes.listings_within_reach, "share"),
    "zips_priced_off_income": (factors.zips_priced_off_income, "price_ratio"),
    "regress_price_on_factors": (factors.regress_price_on_factors, "test_r2"),
    "choose_price_penalty": (factors.choose_price_penalty, "cv_rmse"),
    "train_test_assignment": (modeling.train_test_assignment, "bucket"),
    "regress_price": (modeling.regress_price, "slope"),
    "regress_price_per_sq_ft": (modeling.regress_price_per_sq_ft, "slope"),
    "price_model_predictions": (modeling.price_model_predictions, "prediction"),
    "price_per_sq_ft_model_predictions": (modeling.price_per_sq_ft_model_predictions, "prediction"),
    "feature_summary_stats": (modeling.feature_summary_stats, "mean"),
}


@dataclass(frozen=True)
class Request:
    """One analysis to run: its name and the parameters that differ from their defaults."""

    query: str
    parameters: dict[str, Any] = field(default_factory=dict)


NEW_YORK = ("10001", "14975")
DEFAULT_REQUESTS = (
    Request("region_gross_gap", {"zips": NEW_YORK}),
    Request("region_years_to_buy", {"zips": NEW_YORK, "year": 2019}),
    Request("bracket_share", {"bracket": 6}),
    Request("bracket_disparity", {"year": 2017, "low": 2, "high": 5}),
    Request("state_zipcodes", {"state": "CA"}),
    Request("least_affordable_states", {"year": 2019}),
)


def run_analysis(agi_zip: DataFrame, inventory_zip: DataFrame, query: str, **parameters: Any) -> DataFrame:
    """One analysis with its own parameters, such as ``year``, ``zips``, ``state``, ``bracket`` or ``k``."""
    if query not in ANALYSES:
        raise ValueError(f"unknown analysis {query!r}; use one of {', '.join(sorted(ANALYSES))}")
    function = ANALYSES[query][0]
    known = inspect.signature(function).parameters
    if unknown := set(parameters) - set(known):
        raise ValueError(f"{query} has no parameter {', '.join(sorted(unknown))}")
    tables = {"agi_zip": agi_zip, "inventory_zip": inventory_zip}
    return function(**{name: table for name, table in tables.items() if name in known}, **parameters)


def run_chosen_analyses(agi_zip: DataFrame, inventory_zip: DataFrame, requests: Sequence[Request] = DEFAULT_REQUESTS) -> DataFrame:
    """All rows of every request: its number and name, ``zipcode`` and ``state`` where it has them, and the ranked ``value``."""
    results = []
    for number, request in enumerate(requests, 1):
        known = inspect.signature(ANALYSES[request.query][0]).parameters if request.query in ANALYSES else {}
        unlimited = {name: None for name in ("k", "n") if name in known}
        rows = run_analysis(agi_zip, inventory_zip, request.query, **{**unlimited, **request.parameters})
        value = ANALYSES[request.query][1]
        keys = [(F.col(c) if c in rows.columns else F.lit(None)).cast("string").alias(c) for c in ("zipcode", "state")]
        results.append(rows.select(F.lit(number).alias("request"), F.lit(request.query).alias("query"), *keys,
                                   (F.col(value) if value else F.lit(None)).cast("double").alias("value")))
    return reduce(DataFrame.unionAll, results)
