"""Audits and profiles on empty inputs give zeros and nulls, never missing rows."""

from __future__ import annotations

from hearth.plans import profiles
from hearth.schemas import INCOME_LINES, INCOME_TABLE, LISTING_LINES, LISTING_TABLE


def test_empty_inputs(spark):
    income_lines = spark.createDataFrame([], INCOME_LINES)
    listing_lines = spark.createDataFrame([], LISTING_LINES)
    audit = {r["dataset"]: r["lines"] for r in profiles.record_count_audit(income_lines, listing_lines).collect()}
    assert audit == {"income_raw": 0, "listings_raw": 0, "income_clean": 0, "listings_clean": 0}
    sizes = profiles.text_size_profile(income_lines, listing_lines).collect()
    assert sorted(tuple(r) for r in sizes) == sorted(
        (d, 0, 0, 0) for d in ["income_raw", "listings_raw", "income_clean", "listings_clean"])
    recon = profiles.clean_count_reconciliation(income_lines, listing_lines).collect()
    assert sorted(tuple(r) for r in recon) == [("income", 0, 0, 0, 0, True), ("listings", 0, 0, 0, 0, True)]
    ranges = profiles.profile_income(spark.createDataFrame([], INCOME_TABLE)).collect()
    assert len(ranges) == 9 and all(r["min_value"] is None and r["max_value"] is None for r in ranges)
    quartiles = profiles.approx_listing_percentiles(spark.createDataFrame([], LISTING_TABLE)).collect()
    assert len(quartiles) == 6 and all(r["p25"] is None for r in quartiles)
    schema = profiles.describe_schema(spark, income_lines, listing_lines).collect()
    assert len(schema) == 21
