"""Price regressions: repeatable split, elastic-net fit, report and held-out scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearth import defaults
from hearth.operators import regression
from hearth.plans.affordability import price_features, price_per_sq_ft_features
from hearth.session import saved

PRICE_LABEL = "avg_median_listing_price"
PER_SQ_FT_LABEL = "avg_median_per_sq_ft"
FEATURE = "post_tax_income"


def train_test_assignment(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR,
                          seed: str = defaults.SPLIT_SEED) -> DataFrame:
    """Price feature rows with both values, each ZIP hashed to training or held-out."""
    return regression.assign_split(price_features(agi_zip, inventory_zip, year), FEATURE, PRICE_LABEL, seed)


def per_sq_ft_assignment(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR,
                         seed: str = defaults.SPLIT_SEED) -> DataFrame:
    """Price-per-square-foot feature rows with the same ZIP split rule."""
    return regression.assign_split(price_per_sq_ft_features(agi_zip, inventory_zip, year), FEATURE, PER_SQ_FT_LABEL,
                                   seed)


def _fit(split: DataFrame, label: str, solver: str) -> regression.LineModel:
    train = split.where("is_train")
    if solver == "closed_form":
        return regression.fit_elastic_net(train, FEATURE, label)
    if solver == "mllib":
        return regression.fit_mllib(train, FEATURE, label)
    raise ValueError(f"unknown solver {solver!r}; use 'closed_form' or 'mllib'")


def _fit_and_report(split: DataFrame, label: str, solver: str) -> DataFrame:
    """Fit on the training rows and report coefficients and fit, computing the split once."""
    split = saved(split)
    return regression.fit_report(_fit(split, label, solver), split, FEATURE, label)


def _fit_and_score(split: DataFrame, label: str, solver: str) -> DataFrame:
    """Fit on the training rows and score the held-out ones, computing the split once."""
    split = saved(split)
    held_out = split.where("NOT is_train").select("zipcode", "state", FEATURE, label)
    return regression.predict(_fit(split, label, solver), held_out, FEATURE)


def models_of(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR) -> dict[str, DataFrame]:
    """Reports, predictions and feature statistics of both models; each feature table is built once."""
    price = saved(train_test_assignment(agi_zip, inventory_zip, year))
    per_sq_ft = saved(per_sq_ft_assignment(agi_zip, inventory_zip, year))
    out = {"feature_summary_stats": regression.summary_stats(price.where("is_train"), [FEATURE, PRICE_LABEL])}
    for split, label, report, scores in ((price, PRICE_LABEL, "regress_price", "price_model_predictions"),
                                         (per_sq_ft, PER_SQ_FT_LABEL, "regress_price_per_sq_ft", "price_per_sq_ft_model_predictions")):
        model = _fit(split, label, "closed_form")
        out[report] = regression.fit_report(model, split, FEATURE, label)
        out[scores] = regression.predict(model, split.where("NOT is_train").select("zipcode", "state", FEATURE, label), FEATURE)
    return out


def regress_price(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR,
                  seed: str = defaults.SPLIT_SEED, solver: str = "closed_form") -> DataFrame:
    """Fit price on post-tax income; one row of coefficients and fit metrics."""
    return _fit_and_report(train_test_assignment(agi_zip, inventory_zip, year, seed), PRICE_LABEL, solver)


def regress_price_per_sq_ft(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR,
                            seed: str = defaults.SPLIT_SEED, solver: str = "closed_form") -> DataFrame:
    """Fit price per square foot on post-tax income; one row of coefficients and fit metrics."""
    return _fit_and_report(per_sq_ft_assignment(agi_zip, inventory_zip, year, seed), PER_SQ_FT_LABEL, solver)


def price_model_predictions(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR,
                            seed: str = defaults.SPLIT_SEED, solver: str = "closed_form") -> DataFrame:
    """Held-out ZIPs scored by the price model, ZIP and state beside each prediction."""
    return _fit_and_score(train_test_assignment(agi_zip, inventory_zip, year, seed), PRICE_LABEL, solver)


def price_per_sq_ft_model_predictions(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR,
                                      seed: str = defaults.SPLIT_SEED, solver: str = "closed_form") -> DataFrame:
    """Held-out ZIPs scored by the price-per-square-foot model."""
    return _fit_and_score(per_sq_ft_assignment(agi_zip, inventory_zip, year, seed), PER_SQ_FT_LABEL, solver)


def feature_summary_stats(agi_zip: DataFrame, inventory_zip: DataFrame, year: int = defaults.YEAR,
                          seed: str = defaults.SPLIT_SEED) -> DataFrame:
    """Count, mean, sample deviation, min and max of feature and label over training rows."""
    train = train_test_assignment(agi_zip, inventory_zip, year, seed).where("is_train")
    return regression.summary_stats(train, [FEATURE, PRICE_LABEL])
