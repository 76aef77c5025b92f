"""One function per named job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``:
``agi_lines`` and ``inventory_lines`` (raw lines), ``agi_zip`` and
``inventory_zip`` (typed tables).  Each function reads what it needs, runs
the job with its default parameters and returns the result as a DataFrame.
Jobs that write keep their outputs below the session's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth import streaming
from hearth.operators import cleaning
from hearth.plans import (
    affordability,
    batch,
    chosen,
    cleaning_jobs,
    deliveries,
    factors,
    incomes,
    modeling,
    national,
    previews,
    prices,
    profiles,
    quality,
    regional,
)
from hearth.session import new_run_id, shared_root, stable_key
from hearth.sources import read_table
from hearth.sources.counted_text import write_single_sorted_text
from hearth.sources.quoted_listings import read_quoted_listings as parse_quoted_listings


def _income(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agi_zip")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_zip")


def _income_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agi_lines")


def _listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_lines")


def _space(spark: SparkSession, data_dir: str, job: str) -> cleaning_jobs.TableSpace:
    """Tables of one job over one input folder, in a database of their own."""
    return cleaning_jobs.TableSpace(
        output_root=f"{shared_root(spark)}/tables",
        database=f"hearth_{job}_{stable_key(data_dir)}",
    )


# Cleaning ------------------------------------------------------------------------

def clean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw income lines; writes the table, per-year text and rejects."""
    out = cleaning_jobs.clean_income_job(spark, _income_lines(spark, data_dir), _space(spark, data_dir, "clean"))
    return out.clean


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listing lines for 2018; writes the table, text and rejects."""
    out = cleaning_jobs.clean_listings_job(spark, _listing_lines(spark, data_dir), _space(spark, data_dir, "clean"))
    return out.clean


def clean_income_string_zip_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw income lines with the text-comparison ZIP test of earlier published counts."""
    return cleaning.clean_income_string_zip_rule(_income_lines(spark, data_dir))


def income_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw income lines the cleaner drops, written to their own table."""
    return cleaning_jobs.write_income_rejects(spark, _income_lines(spark, data_dir), _space(spark, data_dir, "clean"))


def listing_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing lines the cleaner drops, written to their own table."""
    return cleaning_jobs.write_listing_rejects(spark, _listing_lines(spark, data_dir),
                                               _space(spark, data_dir, "clean"))


def income_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned income rows that came from more than one raw line."""
    return cleaning.duplicate_rows(cleaning.clean_income(_income_lines(spark, data_dir)))


def listing_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listing rows that came from more than one raw line."""
    return cleaning.duplicate_rows(cleaning.clean_listings(_listing_lines(spark, data_dir)))


def load_income_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned income catalog table from raw lines and read it back."""
    return cleaning_jobs.load_income_table(spark, _income_lines(spark, data_dir), _space(spark, data_dir, "load"))


def load_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned listing catalog table from raw lines and read it back."""
    return cleaning_jobs.load_listings_table(spark, _listing_lines(spark, data_dir), _space(spark, data_dir, "load"))


# Audits and profiles ---------------------------------------------------------------

def record_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both raw inputs and rows of both cleaned outputs."""
    return profiles.record_count_audit(_income_lines(spark, data_dir), _listing_lines(spark, data_dir))


def text_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, words and bytes of raw and cleaned text."""
    return profiles.text_size_profile(_income_lines(spark, data_dir), _listing_lines(spark, data_dir))


def clean_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw = rejected + kept lines for both inputs."""
    return profiles.clean_count_reconciliation(_income_lines(spark, data_dir), _listing_lines(spark, data_dir))


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the two cleaned tables."""
    return profiles.describe_schema(spark, _income_lines(spark, data_dir), _listing_lines(spark, data_dir))


def profile_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of every numeric income column."""
    return profiles.profile_income(_income(spark, data_dir))


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of every listing column other than the ZIP."""
    return profiles.profile_listings(_listings(spark, data_dir))


def approx_state_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ZIPs per state."""
    return profiles.approx_state_zip_counts(_income(spark, data_dir))


def approx_listing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each listing measure."""
    return profiles.approx_listing_percentiles(_listings(spark, data_dir))


def cleaned_lines_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last ten lines of the cleaned 2018 income text."""
    return profiles.cleaned_lines_head_tail(_income_lines(spark, data_dir))


def export_counted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 2018 income as one sorted counted-text file; return its lines in order."""
    path = f"{shared_root(spark)}/exports/income_counted_text/{new_run_id()}"
    write_single_sorted_text(profiles.export_lines(_income(spark, data_dir)), path)
    return spark.read.text(path).withColumnRenamed("value", "line").orderBy("line")


def listing_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, ZIP) keys of the listing table with repeated or revised rows."""
    return quality.listing_revision_report(_listings(spark, data_dir))


def income_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ZIP, tax year, bracket) keys of the income table with repeated or revised rows."""
    return quality.income_revision_report(_income(spark, data_dir))


def zip_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean median listing price per ZIP and its change from the year before."""
    return national.zip_price_trend(_listings(spark, data_dir))


def state_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean ZIP price per state and its change from the year before."""
    return national.state_price_trend(_income(spark, data_dir), _listings(spark, data_dir))


def bracket_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ZIP's share of returns per bracket, for every tax year."""
    return regional.bracket_share_by_year(_income(spark, data_dir))


def state_bracket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's share of returns per bracket, for every tax year."""
    return regional.state_bracket_mix(_income(spark, data_dir))


# Descriptive analyses --------------------------------------------------------------

def joined_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five income x listing pairs of the same ZIP."""
    return previews.joined_preview(_income(spark, data_dir), _listings(spark, data_dir))


def cross_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five income rows paired with five listing rows."""
    return previews.cross_preview(_income(spark, data_dir), _listings(spark, data_dir))


def state_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten smallest NY ZIPs with income rows."""
    return previews.state_zipcodes(_income(spark, data_dir))


def state_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten listing rows of NY ZIPs."""
    return previews.state_listings(_income(spark, data_dir), _listings(spark, data_dir))


def most_expensive_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five states with the highest mean listing price over the detail join."""
    return national.most_expensive_states(_income(spark, data_dir), _listings(spark, data_dir))


def zip_income_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten ZIPs with the largest total income."""
    return national.zip_income_totals(_income(spark, data_dir))


def zip_state_income_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten (ZIP, state) pairs with the largest total income."""
    return national.zip_state_income_totals(_income(spark, data_dir))


def zip_listing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five ZIPs with the highest mean median listing price."""
    return national.zip_listing_means(_listings(spark, data_dir))


def zip_gross_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten ZIPs with gross income furthest below the price."""
    return national.zip_gross_gap(_income(spark, data_dir), _listings(spark, data_dir))


def zip_post_tax_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten ZIPs with post-tax income furthest below the price."""
    return national.zip_post_tax_gap(_income(spark, data_dir), _listings(spark, data_dir))


def state_post_tax_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten states by mean post-tax gap."""
    return national.state_post_tax_gap(_income(spark, data_dir), _listings(spark, data_dir))


def least_affordable_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten states needing the most years of income to buy."""
    return national.least_affordable_states(_income(spark, data_dir), _listings(spark, data_dir))


def most_affordable_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten states needing the fewest years of income to buy."""
    return national.most_affordable_states(_income(spark, data_dir), _listings(spark, data_dir))


def state_years_to_buy_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years to buy per state for every year with both kinds of data."""
    return national.state_years_to_buy_by_year(_income(spark, data_dir), _listings(spark, data_dir))


def gross_gap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross income against price for every matched ZIP."""
    return national.gross_gap_table(_income(spark, data_dir), _listings(spark, data_dir))


def region_gross_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten California ZIPs with gross income furthest below the price."""
    return regional.region_gross_gap(_income(spark, data_dir), _listings(spark, data_dir))


def region_years_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten California ZIPs needing the most years of income to buy."""
    return regional.region_years_to_buy(_income(spark, data_dir), _listings(spark, data_dir))


def top_bracket_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five California top-bracket rows with the most returns."""
    return regional.top_bracket_zips(_income(spark, data_dir))


def bottom_bracket_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five California bottom-bracket rows with the most returns."""
    return regional.bottom_bracket_zips(_income(spark, data_dir))


def bracket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five California ZIPs with the largest bottom-bracket share."""
    return regional.bracket_share(_income(spark, data_dir))


def bracket_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten California ZIPs with the widest top-minus-bottom bracket share."""
    return regional.bracket_disparity(_income(spark, data_dir))


def disparity_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracket disparity beside listing means, California."""
    return regional.disparity_with_prices(_income(spark, data_dir), _listings(spark, data_dir))


def zip_bracket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ZIP's share of returns per bracket."""
    return regional.zip_bracket_shares(_income(spark, data_dir))


def zip_income_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three income-per-return measures for every (ZIP, state)."""
    return affordability.zip_income_measures(_income(spark, data_dir))


def zip_affordability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income measures, price and years to buy for every matched ZIP."""
    return affordability.zip_affordability_table(_income(spark, data_dir), _listings(spark, data_dir))


def state_affordability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income measures, price and years to buy for every state."""
    return affordability.state_affordability_table(_income(spark, data_dir), _listings(spark, data_dir))


def zip_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIPs with income, with listings and with both, per state."""
    return affordability.zip_match_coverage(_income(spark, data_dir), _listings(spark, data_dir))


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ZIP post-tax income and mean median price."""
    return affordability.price_features(_income(spark, data_dir), _listings(spark, data_dir))


def price_per_sq_ft_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ZIP post-tax income and mean median price per square foot."""
    return affordability.price_per_sq_ft_features(_income(spark, data_dir), _listings(spark, data_dir))


def state_income_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state mean post-tax income, price and gap."""
    return affordability.state_income_vs_price(_income(spark, data_dir), _listings(spark, data_dir))


# Models -------------------------------------------------------------------------------

def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash split of the price feature rows."""
    return modeling.train_test_assignment(_income(spark, data_dir), _listings(spark, data_dir))


def regress_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net fit of price on post-tax income."""
    return modeling.regress_price(_income(spark, data_dir), _listings(spark, data_dir))


def regress_price_per_sq_ft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net fit of price per square foot on post-tax income."""
    return modeling.regress_price_per_sq_ft(_income(spark, data_dir), _listings(spark, data_dir))


def price_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ZIPs scored by the price model."""
    return modeling.price_model_predictions(_income(spark, data_dir), _listings(spark, data_dir))


def price_per_sq_ft_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ZIPs scored by the price-per-square-foot model."""
    return modeling.price_per_sq_ft_model_predictions(_income(spark, data_dir), _listings(spark, data_dir))


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the price model's training rows."""
    return modeling.feature_summary_stats(_income(spark, data_dir), _listings(spark, data_dir))


# Streams ------------------------------------------------------------------------------

def _stream_location(spark: SparkSession, data_dir: str, job: str) -> streaming.StreamLocation:
    """A stream's folders for one input folder; a rerun resumes from its checkpoints."""
    return streaming.StreamLocation(f"{shared_root(spark)}/streams/v4/{job}/{stable_key(data_dir)}")


def _landing(data_dir: str, table: str) -> str:
    """Files of ``table`` landing in ``data_dir``: the table itself and later ``<table>*.parquet`` files."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def stream_clean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean income lines as a stream over the files that have landed; the current table."""
    return streaming.stream_clean_income(spark, _landing(data_dir, "agi_lines"),
                                         _stream_location(spark, data_dir, "clean_income"))


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listing lines as a stream over the files that have landed; the current table."""
    return streaming.stream_clean_listings(spark, _landing(data_dir, "inventory_lines"),
                                           _stream_location(spark, data_dir, "clean_listings"))


def stream_zip_listing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ZIP 2018 listing means kept current over streamed listing rows."""
    return streaming.stream_zip_listing_means(spark, _landing(data_dir, "inventory_zip"),
                                              _stream_location(spark, data_dir, "zip_listing_means"))


def stream_record_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of raw lines received per dataset."""
    return streaming.stream_record_count_audit(spark, _landing(data_dir, "agi_lines"),
                                               _landing(data_dir, "inventory_lines"),
                                               _stream_location(spark, data_dir, "record_count_audit"))


# Deliveries and choices ------------------------------------------------------------------

def affordability_from_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's years to buy per year, from the raw text files in ``income_files`` and ``listing_files``."""
    return deliveries.affordability_from_text_files(
        spark, f"{data_dir}/income_files", f"{data_dir}/listing_files", _space(spark, data_dir, "text_files"))


def replace_income_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income history with 2018 replaced by that year's raw lines."""
    space = _space(spark, data_dir, "income_history")
    deliveries.load_income_history(spark, _income(spark, data_dir), space)
    return deliveries.replace_income_year(spark, _income_lines(spark, data_dir), space)


def run_chosen_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default list of analyses, each with its own parameters."""
    return chosen.run_chosen_analyses(_income(spark, data_dir), _listings(spark, data_dir))


def state_bracket_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's bracket shares per year and their change from the year before."""
    return regional.state_bracket_mix_trend(_income(spark, data_dir))


def tax_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely incomes and taxes by ZIP go with property prices, for every year."""
    return factors.tax_price_correlations(_income(spark, data_dir), _listings(spark, data_dir))


def regress_price_on_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ZIP's price predicted from income, top-bracket share, home size and supply."""
    return factors.regress_price_on_factors(_income(spark, data_dir), _listings(spark, data_dir))


def read_quoted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole listing history read as quoted CSV, malformed lines apart."""
    return parse_quoted_listings(_listing_lines(spark, data_dir))


def merge_listing_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded listing table with the delivered listing history merged into it."""
    space = _space(spark, data_dir, "listing_history")
    deliveries.load_listing_history(spark, _listings(spark, data_dir), space)
    return deliveries.merge_listing_delivery(spark, _listing_lines(spark, data_dir), space)


def income_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered income year compared with the one before it, state by state."""
    return deliveries.income_delivery_check(_income_lines(spark, data_dir))


def choose_price_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of the factor model under each penalty, and the one to take."""
    return factors.choose_price_penalty(_income(spark, data_dir), _listings(spark, data_dir))


def zips_priced_off_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIPs' prices beside what their income suggests on a robust line."""
    return factors.zips_priced_off_income(_income(spark, data_dir), _listings(spark, data_dir))


def state_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's monthly price index, free of changes in which ZIPs are listed."""
    return prices.state_price_index(_income(spark, data_dir), _listings(spark, data_dir))


def state_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles of all homes for sale, per state and year."""
    return prices.state_price_quartiles(_income(spark, data_dir), _listings(spark, data_dir))


def zip_price_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ZIP's price history cut into phases of steady growth or decline."""
    return prices.zip_price_phases(_listings(spark, data_dir))


def forecast_zip_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ZIP's expected price for the next year, beside all earlier forecasts and what came."""
    return prices.forecast_zip_prices(_listings(spark, data_dir))


def zip_income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of incomes per ZIP and year."""
    return incomes.zip_income_inequality(_income(spark, data_dir))


def steady_zip_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per return per ZIP and year, steadied for small ZIPs."""
    return incomes.steady_zip_incomes(_income(spark, data_dir))


def listings_within_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each state's homes for sale that every income bracket could afford, per year."""
    return incomes.listings_within_reach(_income(spark, data_dir), _listings(spark, data_dir))


def price_income_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many years income changes precede the price changes that fit them best, per ZIP."""
    return incomes.price_income_lag(_income(spark, data_dir), _listings(spark, data_dir))


# Whole runs ----------------------------------------------------------------------------

def descriptive_analysis_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every 2018 descriptive analysis to its own output; one summary row per output."""
    return batch.descriptive_analysis_batch(spark, _income(spark, data_dir), _listings(spark, data_dir),
                                            f"{shared_root(spark)}/batch/{stable_key(data_dir)}")


def affordability_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to models: clean, audit, load, profile, analyse and fit; one summary row per output."""
    return batch.affordability_end_to_end(
        spark, _income_lines(spark, data_dir), _listing_lines(spark, data_dir),
        _income(spark, data_dir), _listings(spark, data_dir),
        f"{shared_root(spark)}/end_to_end/{stable_key(data_dir)}",
        database=f"hearth_run_{stable_key(data_dir)}",
    )
