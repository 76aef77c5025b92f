"""Column names and types of every job's result."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from hearth import entrypoints
from tests.compare import data_dir

COLUMNS = {
    "affordability_from_text_files": "year int, state string, a double, m double, diff double, years double",
    "approx_listing_percentiles": "column_name string, p25 double, p50 double, p75 double",
    "approx_state_zip_counts": "state string, approx_zips double",
    "bottom_bracket_zips": "zipcode string, state string, agi_stub int, n1 double, total_income double, state_and_local double, real_estate double, num_paid double, paid_amount double, taxable_amount double",
    "bracket_disparity": "zipcode string, total_n1 double, percentage_low double, percentage_high double, diff double",
    "bracket_share": "zipcode string, n1 double, agi_stub int, percentage double",
    "clean_count_reconciliation": "dataset string, raw_lines bigint, rejected_lines bigint, kept_lines bigint, clean_rows bigint, balanced boolean",
    "clean_income": "zipcode string, state string, agi_stub int, n1 double, total_income double, state_and_local double, real_estate double, num_paid double, paid_amount double, taxable_amount double, tax_year int, dup_count bigint",
    "clean_income_string_zip_rule": "zipcode string, state string, agi_stub int, n1 double, total_income double, state_and_local double, real_estate double, num_paid double, paid_amount double, taxable_amount double, tax_year int, dup_count bigint",
    "clean_listings": "date_col int, zipcode string, median_listing_price double, active_listing_count double, median_per_sq_ft double, median_sq_ft double, avg_listing_price double, total_listing_count double, dup_count bigint",
    "cleaned_lines_head_tail": "end string, position int, line string",
    "cross_preview": "zipcode string, state string, agi_stub int, total_income double, listing_zipcode string, active_listing_count double, avg_listing_price double",
    "describe_schema": "table_name string, position int, column_name string, data_type string",
    "disparity_with_prices": "zipcode string, total_n1 double, percentage_low double, percentage_high double, diff double, med double, act double, med_sq double, avg_l double",
    "export_counted_text": "line string",
    "feature_summary_stats": "column_name string, count bigint, mean double, stddev double, min double, max double",
    "gross_gap_table": "zipcode string, state string, avg_income double, avg_median_listing_price double, diff double",
    "income_duplicate_report": "zipcode string, state string, agi_stub int, n1 double, total_income double, state_and_local double, real_estate double, num_paid double, paid_amount double, taxable_amount double, tax_year int, dup_count bigint",
    "income_line_rejects": "value string, tax_year int, reason string",
    "joined_preview": "zipcode string, state string, agi_stub int, total_income double, active_listing_count double, avg_listing_price double",
    "least_affordable_states": "state string, a double, m double, diff double, years double",
    "listing_duplicate_report": "date_col int, zipcode string, median_listing_price double, active_listing_count double, median_per_sq_ft double, median_sq_ft double, avg_listing_price double, total_listing_count double, dup_count bigint",
    "listing_line_rejects": "value string, reason string",
    "load_income_table": "zipcode string, state string, agi_stub int, n1 double, total_income double, state_and_local double, real_estate double, num_paid double, paid_amount double, taxable_amount double, tax_year int, dup_count bigint",
    "load_listings_table": "date_col int, zipcode string, median_listing_price double, active_listing_count double, median_per_sq_ft double, median_sq_ft double, avg_listing_price double, total_listing_count double, dup_count bigint",
    "most_affordable_states": "state string, a double, m double, diff double, years double",
    "most_expensive_states": "state string, avg_state_price double",
    "price_features": "zipcode string, state string, post_tax_income double, avg_median_listing_price double, diff double",
    "price_model_predictions": "zipcode string, state string, post_tax_income double, avg_median_listing_price double, prediction double",
    "price_per_sq_ft_features": "zipcode string, state string, post_tax_income double, avg_median_per_sq_ft double",
    "price_per_sq_ft_model_predictions": "zipcode string, state string, post_tax_income double, avg_median_per_sq_ft double, prediction double",
    "profile_income": "column_name string, min_value double, max_value double",
    "profile_listings": "column_name string, min_value double, max_value double",
    "read_counted_text": "zipcode string, state string, agi_stub int, n1 double, total_income double, state_and_local double, real_estate double, num_paid double, paid_amount double, taxable_amount double, dup_count bigint",
    "record_count_audit": "dataset string, lines bigint",
    "region_gross_gap": "zipcode string, state string, avg_income double, avg_median_listing_price double, diff double",
    "region_years_to_buy": "zipcode string, state string, post_tax_income double, avg_median_listing_price double, diff double, years double",
    "regress_price": "slope double, intercept double, train_rmse double, train_r2 double, test_r2 double, train_rows bigint, test_rows bigint",
    "regress_price_on_factors": "post_tax_income double, high_share double, sq_ft double, active double, intercept double, train_rmse double, train_r2 double, test_r2 double, train_rows bigint, test_rows bigint",
    "regress_price_per_sq_ft": "slope double, intercept double, train_rmse double, train_r2 double, test_r2 double, train_rows bigint, test_rows bigint",
    "replace_income_year": "zipcode string, state string, agi_stub int, n1 double, total_income double, state_and_local double, real_estate double, num_paid double, paid_amount double, taxable_amount double, tax_year int",
    "run_chosen_analyses": "request int, query string, zipcode string, state string, value double",
    "state_affordability_table": "state string, matched_zips bigint, mean_gross double, mean_income_tax double, mean_all_tax double, mean_price double, years_gross double, years_income_tax double, years_all_tax double",
    "state_bracket_mix_trend": "state string, agi_stub int, tax_year int, percentage double, change double",
    "state_income_vs_price": "state string, avg_post_tax_income double, avg_median_listing_price double, avg_diff double",
    "state_listings": "zipcode string, active_listing_count double, avg_listing_price double",
    "state_post_tax_gap": "state string, avg_post_tax_income double, avg_median_listing_price double, avg_diff double",
    "state_years_to_buy_by_year": "year int, state string, a double, m double, diff double, years double",
    "state_zipcodes": "zipcode string",
    "stream_clean_income": "zipcode string, state string, agi_stub int, n1 double, total_income double, state_and_local double, real_estate double, num_paid double, paid_amount double, taxable_amount double, tax_year int, dup_count bigint",
    "stream_clean_listings": "date_col int, zipcode string, median_listing_price double, active_listing_count double, median_per_sq_ft double, median_sq_ft double, avg_listing_price double, total_listing_count double, dup_count bigint",
    "stream_record_count_audit": "dataset string, lines bigint",
    "stream_zip_listing_means": "zipcode string, avg_median_listing_price double, avg_active_listing_count double, avg_median_per_sq_ft double, avg_avg_listing_price double",
    "tax_price_correlations": "year int, income_measure string, price_measure string, pairs bigint, correlation double",
    "text_size_profile": "dataset string, lines bigint, words bigint, bytes bigint",
    "top_bracket_zips": "zipcode string, state string, agi_stub int, n1 double, total_income double, state_and_local double, real_estate double, num_paid double, paid_amount double, taxable_amount double",
    "train_test_assignment": "zipcode string, state string, post_tax_income double, avg_median_listing_price double, bucket int, is_train boolean",
    "zip_affordability_table": "zipcode string, state string, gross_income double, net_income_tax double, net_all_tax double, avg_median_listing_price double, years_gross double, years_income_tax double, years_all_tax double",
    "zip_bracket_shares": "zipcode string, agi_stub int, n1 double, percentage double",
    "zip_gross_gap": "zipcode string, state string, avg_income double, avg_median_listing_price double, diff double",
    "zip_income_measures": "zipcode string, state string, returns double, gross_income double, net_income_tax double, net_all_tax double",
    "zip_income_totals": "zipcode string, sum_n1 double, avg_agi_stub double, total_income double, sum_state_and_local double, sum_real_estate double, sum_num_paid double, sum_paid_amount double",
    "zip_listing_means": "zipcode string, avg_median_listing_price double, avg_active_listing_count double, avg_median_per_sq_ft double, avg_avg_listing_price double",
    "zip_match_coverage": "state string, income_zips bigint, matched_zips bigint, listing_only_zips bigint",
    "zip_post_tax_gap": "zipcode string, state string, post_tax_income double, avg_median_listing_price double, diff double",
    "zip_state_income_totals": "zipcode string, state string, sum_n1 double, avg_agi_stub double, total_income double, sum_state_and_local double, sum_real_estate double, sum_num_paid double, sum_paid_amount double",
}


@pytest.mark.parametrize("name", [n for n in COLUMNS if hasattr(entrypoints, n) and n != "affordability_from_text_files"])
def test_columns_of_a_job(spark, name):
    found = getattr(entrypoints, name)(spark, data_dir("sf0.001")).schema
    expected = StructType.fromDDL(COLUMNS[name])
    assert [(f.name, f.dataType) for f in found] == [(f.name, f.dataType) for f in expected]
