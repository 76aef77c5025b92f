"""Batch jobs that run many analyses and leave every result in place.

``descriptive_analysis_batch`` writes each descriptive analysis of one year
to its own folder.  Income sums and listing means per ZIP are computed once
and written; every analysis that needs no more than those reads them instead of
the year's rows.  The small analysis jobs are submitted from a few threads so
they overlap on the cluster.

``affordability_end_to_end`` runs everything from raw lines to models:
cleaning (catalog tables, counted text, rejects), the line-count audit and
reconciliation read from the written tables, profiles, the descriptive
batch and both regressions.  Later steps read what earlier steps wrote, so
no step recomputes the raw scans and lineage stays short.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth import defaults
from hearth.operators import profiling
from hearth.plans import affordability, cleaning_jobs, modeling, national, previews, profiles, quality, regional
from hearth.schemas import INCOME_MEASURES, LISTING_MEASURES
from hearth.session import new_run_id, saved
from hearth.sources import income_rows, listing_rows

Analysis = Callable[[DataFrame, DataFrame], DataFrame]

# The descriptive analyses of one year, each over (income rows, listing rows).
DESCRIPTIVE: dict[str, Analysis] = {
    "joined_preview": lambda income, listings: previews.joined_preview(income, listings),
    "cross_preview": lambda income, listings: previews.cross_preview(income, listings),
    "state_zipcodes": lambda income, listings: previews.state_zipcodes(income),
    "state_listings": lambda income, listings: previews.state_listings(income, listings),
    "most_expensive_states": lambda income, listings: national.most_expensive_states(income, listings),
    "zip_income_totals": lambda income, listings: national.zip_income_totals(income),
    "zip_state_income_totals": lambda income, listings: national.zip_state_income_totals(income),
    "top_bracket_zips": lambda income, listings: regional.top_bracket_zips(income),
    "bottom_bracket_zips": lambda income, listings: regional.bottom_bracket_zips(income),
    "bracket_share": lambda income, listings: regional.bracket_share(income),
    "bracket_disparity": lambda income, listings: regional.bracket_disparity(income),
    "disparity_with_prices": lambda income, listings: regional.disparity_with_prices(income, listings),
    "zip_bracket_shares": lambda income, listings: regional.zip_bracket_shares(income),
}

# Those that look at ZIPs only through income sums and listing means.
PER_ZIP: dict[str, Analysis] = {
    "zip_listing_means": lambda income, listings: national.zip_listing_means(listings),
    "zip_gross_gap": lambda income, listings: national.zip_gross_gap(income, listings),
    "zip_post_tax_gap": lambda income, listings: national.zip_post_tax_gap(income, listings),
    "state_post_tax_gap": lambda income, listings: national.state_post_tax_gap(income, listings),
    "least_affordable_states": lambda income, listings: national.least_affordable_states(income, listings),
    "most_affordable_states": lambda income, listings: national.most_affordable_states(income, listings),
    "gross_gap_table": lambda income, listings: national.gross_gap_table(income, listings),
    "region_gross_gap": lambda income, listings: regional.region_gross_gap(income, listings),
    "region_years_to_buy": lambda income, listings: regional.region_years_to_buy(income, listings),
    "zip_income_measures": lambda income, listings: affordability.zip_income_measures(income),
    "zip_affordability_table": lambda income, listings: affordability.zip_affordability_table(income, listings),
    "state_affordability_table": lambda income, listings: affordability.state_affordability_table(income, listings),
    "zip_match_coverage": lambda income, listings: affordability.zip_match_coverage(income, listings),
    "price_features": lambda income, listings: affordability.price_features(income, listings),
    "price_per_sq_ft_features": lambda income, listings: affordability.price_per_sq_ft_features(income, listings),
    "state_income_vs_price": lambda income, listings: affordability.state_income_vs_price(income, listings),
}

SUMMARY_SCHEMA = "step string, output string, location string, rows bigint"


def write_outputs(spark: SparkSession, outputs: dict[str, DataFrame], folder: str, step: str,
                  parallelism: int = 8) -> DataFrame:
    """Write each frame to ``<folder>/<name>`` (parquet); return (step, output, location, rows).

    Writes run from ``parallelism`` threads so the small jobs overlap; each
    thread counts the rows of its written output right after writing it.
    The summary has one row per output.
    """
    def write(item: tuple[str, DataFrame]) -> tuple[str, str, str, int]:
        name, df = item
        location = f"{folder.rstrip('/')}/{name}"
        df.write.parquet(location)
        return step, name, location, spark.read.parquet(location).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = list(pool.map(write, outputs.items()))
    return spark.createDataFrame(written, SUMMARY_SCHEMA)


def zip_year_tables(agi_zip: DataFrame, inventory_zip: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """The year's income and listings reduced to one row per ZIP and state, and per ZIP.

    Both keep the columns of the full tables, with sums of the income measures and
    means of the listing measures, so sums and means per ZIP come out the same.
    """
    income = income_rows(agi_zip, year).groupBy("zipcode", "state", "tax_year").agg(*[F.sum(c).alias(c) for c in INCOME_MEASURES])
    listings = listing_rows(inventory_zip, year).groupBy("zipcode").agg(
        F.min("date_col").alias("date_col"), *[F.avg(c).alias(c) for c in LISTING_MEASURES])
    return saved(income), saved(listings)


def descriptive_analysis_batch(spark: SparkSession, agi_zip: DataFrame, inventory_zip: DataFrame,
                               output_root: str, year: int = defaults.YEAR, run_id: str | None = None,
                               parallelism: int = 8, by_zip: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Write every descriptive analysis of ``year``; returns one summary row per output.

    ``by_zip`` are the year's ``zip_year_tables``, if the caller has them already.
    """
    run_id = run_id or new_run_id()
    by_zip = by_zip or zip_year_tables(agi_zip, inventory_zip, year)
    income, listings = income_rows(agi_zip, year), listing_rows(inventory_zip, year)
    outputs = {name: analysis(income, listings) for name, analysis in DESCRIPTIVE.items()}
    outputs |= {name: analysis(*by_zip) for name, analysis in PER_ZIP.items()}
    # Measures over every year read the whole tables.
    outputs["state_years_to_buy_by_year"] = national.state_years_to_buy_by_year(agi_zip, inventory_zip)
    outputs["zip_price_trend"] = national.zip_price_trend(inventory_zip)
    outputs["state_price_trend"] = national.state_price_trend(agi_zip, inventory_zip)
    outputs["bracket_share_by_year"] = regional.bracket_share_by_year(agi_zip)
    outputs["state_bracket_mix"] = regional.state_bracket_mix(agi_zip)
    outputs["listing_revision_report"] = quality.listing_revision_report(inventory_zip)
    outputs["income_revision_report"] = quality.income_revision_report(agi_zip)
    folder = f"{output_root.rstrip('/')}/descriptive/{run_id}"
    return write_outputs(spark, outputs, folder, "analyse", parallelism)


def affordability_end_to_end(spark: SparkSession, agi_lines: DataFrame, inventory_lines: DataFrame,
                             agi_zip: DataFrame, inventory_zip: DataFrame, output_root: str,
                             database: str = cleaning_jobs.DEFAULT_DATABASE, year: int = defaults.YEAR,
                             parallelism: int = 8, analyse: str = "cleaned") -> DataFrame:
    """Run cleaning, audit, load, profiles, analyses and both regressions; one summary row per output.

    The raw lines are cleaned into catalog tables of ``database``.  With
    ``analyse='cleaned'`` the descriptive analyses and the models then run
    on those freshly cleaned tables (raw files to models); with ``'given'``
    they run on ``agi_zip`` and ``inventory_zip``.  The whole listing history
    is cleaned, so measures by year cover every year.  Every output stays
    under ``output_root`` in this run's folder.
    """
    if analyse not in ("cleaned", "given"):
        raise ValueError(f"analyse must be 'cleaned' or 'given', not {analyse!r}")
    run_id = new_run_id()
    space = cleaning_jobs.TableSpace(output_root=f"{output_root.rstrip('/')}/tables", database=database)
    space.prepare(spark)
    folder = f"{output_root.rstrip('/')}/end_to_end/{run_id}"

    def analyse_and_fit(income_table: DataFrame, listing_table: DataFrame) -> tuple[DataFrame, DataFrame]:
        by_zip = zip_year_tables(income_table, listing_table, year)
        return tuple(cleaning_jobs.run_together(
            lambda: descriptive_analysis_batch(spark, income_table, listing_table, folder, year, run_id,
                                               parallelism, by_zip),
            lambda: write_outputs(spark, modeling.models_of(*by_zip, year), f"{folder}/models", "model", parallelism),
        ))

    def audit(income: cleaning_jobs.CleanOutputs, listings: cleaning_jobs.CleanOutputs) -> DataFrame:
        checks = {
            "record_count_audit": profiling.line_counts({
                "income_raw": agi_lines, "listings_raw": inventory_lines,
                "income_clean": income.clean, "listings_clean": listings.clean,
            }),
            "clean_count_reconciliation": _reconciliation(agi_lines, inventory_lines, income, listings),
            "describe_schema": profiling.describe_schemas(spark, {"income_clean": income.clean,
                                                                  "listings_clean": listings.clean}),
            "profile_income": profiles.profile_income(income.clean),
            "profile_listings": profiles.profile_listings(listings.clean),
        }
        return write_outputs(spark, checks, f"{folder}/audit", "audit", parallelism)

    if analyse == "given":
        # Cleaning, the descriptive analyses and the models do not depend on each other.
        income, listings, (analysed, modelled) = cleaning_jobs.run_together(
            lambda: cleaning_jobs.clean_income_job(spark, agi_lines, space, run_id=run_id),
            lambda: cleaning_jobs.clean_listings_job(spark, inventory_lines, space, run_id=run_id,
                                                     start=defaults.FIRST_MONTH, end=defaults.LAST_MONTH),
            lambda: analyse_and_fit(agi_zip, inventory_zip),
        )
        audited = audit(income, listings)
    else:
        income, listings = cleaning_jobs.run_together(
            lambda: cleaning_jobs.clean_income_job(spark, agi_lines, space, run_id=run_id),
            lambda: cleaning_jobs.clean_listings_job(spark, inventory_lines, space, run_id=run_id,
                                                     start=defaults.FIRST_MONTH, end=defaults.LAST_MONTH),
        )
        # The audit and the analyses both only need the cleaned tables.
        (analysed, modelled), audited = cleaning_jobs.run_together(
            lambda: analyse_and_fit(income.clean.drop("dup_count"), listings.clean.drop("dup_count")),
            lambda: audit(income, listings),
        )
    cleaned = [("clean", space.table(t), spark.table(space.table(t)))
               for t in ["income_clean", "income_clean_text", "income_rejects",
                         "listings_clean", "listings_clean_text", "listings_rejects"]]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counted = list(pool.map(lambda item: (item[0], item[1], item[1], item[2].count()), cleaned))
    out = spark.createDataFrame(counted, SUMMARY_SCHEMA)
    for frame in [audited, analysed, modelled]:
        out = out.unionByName(frame)
    return out


def _reconciliation(agi_lines: DataFrame, inventory_lines: DataFrame,
                    income: cleaning_jobs.CleanOutputs, listings: cleaning_jobs.CleanOutputs) -> DataFrame:
    """Raw = rejected + kept lines per input, from the written reject and clean tables."""
    return profiles.reconcile_counts("income", agi_lines, income.rejects, income.clean).unionByName(
        profiles.reconcile_counts("listings", inventory_lines, listings.rejects, listings.clean))
