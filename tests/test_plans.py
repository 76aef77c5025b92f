"""Physical plans stay JVM-side, push filters to the scans and never build unbounded products."""

from __future__ import annotations

import pytest

from hearth import entrypoints
from hearth.plans import reference_sql_names
from tests.compare import assert_same_rows, data_dir

ANALYSES = [n for n in reference_sql_names() if not n.startswith(("stream_", "load_", "clean_income", "clean_listings",
                                                                  "income_line", "listing_line"))]


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_unbounded_products(spark, name):
    plan = _plan(getattr(entrypoints, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name != "cross_preview":
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_year_filter_reaches_the_parquet_scan(spark):
    plan = _plan(entrypoints.least_affordable_states(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(tax_year), EqualTo(tax_year,2018)" in plan
    assert "GreaterThanOrEqual(date_col,201801), LessThanOrEqual(date_col,201812)" in plan


def test_region_filter_reaches_both_scans(spark):
    plan = _plan(entrypoints.region_gross_gap(spark, data_dir("sf0.001")))
    assert plan.count("GreaterThanOrEqual(zipcode,90001)") >= 2


def test_scans_read_only_needed_columns(spark):
    plan = _plan(entrypoints.zip_listing_means(spark, data_dir("sf0.001")))
    assert "median_sq_ft" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_expensive_states_never_pairs_rows(spark):
    df = entrypoints.most_expensive_states(spark, data_dir("sf0.001"))
    # Both sides are aggregated before the join, so the join meets one row per key.
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert plan.count("Aggregate", join_at) >= 2


@pytest.mark.parametrize("name", ["zip_bracket_shares", "state_affordability_table", "clean_income", "bracket_share"])
def test_results_do_not_depend_on_partition_count(spark, name):
    fn = getattr(entrypoints, name)
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [tuple(r) for r in fn(spark, folder).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [tuple(r) for r in fn(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


@pytest.mark.parametrize("name", ["record_count_audit", "text_size_profile", "clean_count_reconciliation"])
def test_audits_scan_each_raw_table_once(spark, name):
    plan = _plan(getattr(entrypoints, name)(spark, data_dir("sf0.001")))
    assert plan.count("agi_lines.parquet") == 1
    assert plan.count("inventory_lines.parquet") == 1


FULLY_SORTED = {"gross_gap_table", "state_income_vs_price", "export_counted_text"}


@pytest.mark.parametrize("name", ANALYSES)
def test_no_intermediate_global_sort(spark, name):
    plan = _plan(getattr(entrypoints, name)(spark, data_dir("sf0.001")))
    assert plan.count("rangepartitioning") <= (1 if name in FULLY_SORTED else 0)


def test_preview_head_and_tail(spark):
    from hearth.operators.ranking import preview

    df = spark.createDataFrame([(i, None if i % 4 == 0 else i % 3) for i in range(20)], "a int, b int")
    head = [tuple(r) for r in preview(df, 3, ["b", "a"]).collect()]
    tail = [tuple(r) for r in preview(df, 3, ["b", "a"], from_end=True).collect()]
    everything = sorted([tuple(r) for r in df.collect()], key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert head == everything[:3] and tail == everything[-3:]
