"""Jobs that write: catalog reruns, counted text files, rejects and the batch runs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from hearth.operators import cleaning
from hearth.plans import batch, cleaning_jobs, profiles
from hearth.sources import read_table
from hearth.sources.counted_text import read_counted_text, write_single_sorted_text
from hearth.schemas import INCOME_TABLE
from pyspark.sql import types as T
from tests.compare import assert_same_rows, data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_rerun_after_a_stop_leaves_one_copy(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "agi_lines")
    space = cleaning_jobs.TableSpace(output_root=scratch, database="hearth_rerun")
    # A run stopped after writing part of its rows: files exist in its own folder only.
    stopped = cleaning_jobs.TableSpace(output_root=scratch, database="hearth_rerun").run_folder("income_clean", "stopped")
    cleaning.clean_income(lines).limit(5).write.parquet(stopped)
    first = cleaning_jobs.load_income_table(spark, lines, space)
    second = cleaning_jobs.load_income_table(spark, lines, space)
    expected = _rows(cleaning.clean_income(lines))
    assert_same_rows(_rows(second), expected)
    assert_same_rows(_rows(spark.table("hearth_rerun.income_clean").select(*first.columns)), expected)


def test_a_load_that_stops_leaves_the_table_as_it_was(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "agi_lines")
    space = cleaning_jobs.TableSpace(output_root=scratch, database="hearth_stopped")
    before = _rows(cleaning_jobs.load_income_table(spark, lines, space))
    failing = lines.withColumn("value", F.when(F.rand() >= 0, F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        cleaning_jobs.load_income_table(spark, failing, space)
    columns = cleaning.clean_income(lines).columns
    assert_same_rows(_rows(spark.table("hearth_stopped.income_clean").select(*columns)), before)


def test_only_kept_lines_are_shuffled(spark):
    lines = read_table(spark, data_dir("odd"), "agi_lines")
    grouped = cleaning.count_income_copies(cleaning.income_projection(lines))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in grouped and "value#" not in grouped.split("Exchange")[0]
    rejects = cleaning.income_line_rejects(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in rejects


def test_clean_job_writes_sorted_text_per_year_and_rejects(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "agi_lines")
    space = cleaning_jobs.TableSpace(output_root=scratch, database="hearth_clean_job")
    out = cleaning_jobs.clean_income_job(spark, lines, space)
    assert_same_rows(_rows(out.clean), _rows(cleaning.clean_income(lines)))
    years = [r[0] for r in lines.select("tax_year").distinct().collect()]
    for year in years:
        files = [f for f in glob.glob(f"{scratch}/hearth_clean_job/income_clean_text/*/tax_year={year}/part-*")
                 if os.path.getsize(f) > 0]
        assert len(files) == 1
        with open(files[0], "rb") as fh:
            text = fh.read().splitlines()
        assert text == sorted(text)
    raw, rejected = lines.count(), out.rejects.count()
    kept = out.clean.agg(F.sum("dup_count")).first()[0]
    assert raw == rejected + kept
    assert_same_rows(_rows(out.rejects), _rows(cleaning.income_line_rejects(lines)))
    # Rebalanced writes: a few files per year, not one per upstream task.
    for year in years:
        typed_files = glob.glob(f"{scratch}/hearth_clean_job/income_clean/*/tax_year={year}/*.parquet")
        assert 1 <= len(typed_files) <= 2, (year, len(typed_files))


def test_listing_job_outputs(spark, scratch):
    # Every line landing twice, spread over several input splits, so rejected repeats span splits.
    lines = read_table(spark, data_dir("odd"), "inventory_lines")
    doubled = lines.unionAll(lines).repartition(5)
    space = cleaning_jobs.TableSpace(output_root=scratch, database="hearth_listing_job")
    out = cleaning_jobs.clean_listings_job(spark, doubled, space)
    assert_same_rows(_rows(out.clean), _rows(cleaning.clean_listings(doubled)))
    assert_same_rows(_rows(out.rejects), _rows(cleaning.listing_line_rejects(doubled)))
    text = [r["line"] for r in out.text.collect()]
    assert sorted(text) == sorted(r["line"] for r in cleaning.listing_counted_lines(doubled).collect())


def test_counted_text_round_trip(spark, scratch):
    income = read_table(spark, data_dir("odd"), "agi_zip")
    path = f"{scratch}/counted"
    write_single_sorted_text(profiles.export_lines(income), path)
    parts = [f for f in glob.glob(f"{path}/part-*") if os.path.getsize(f) > 0]
    assert len(parts) == 1
    schema = T.StructType([f for f in INCOME_TABLE.fields if f.name != "tax_year"])
    back = read_counted_text(spark, path, schema)
    expanded = back.select(F.expr("explode(array_repeat(struct(*), cast(dup_count as int)))").alias("r")).select("r.*")
    original = income.where("tax_year = 2018").drop("tax_year")
    assert_same_rows(_rows(expanded.drop("dup_count")), _rows(original))


def test_descriptive_batch_writes_each_analysis(spark, scratch):
    folder = data_dir("sf0.001")
    income, listings = read_table(spark, folder, "agi_zip"), read_table(spark, folder, "inventory_zip")
    summary = {r["output"]: r for r in batch.descriptive_analysis_batch(spark, income, listings, scratch).collect()}
    assert {*batch.DESCRIPTIVE, *batch.PER_ZIP} <= set(summary)
    for name, analysis in batch.PER_ZIP.items():
        year = income.where("tax_year = 2018"), listings.where("date_col BETWEEN 201801 AND 201812")
        assert_same_rows(_rows(spark.read.parquet(summary[name]["location"])), _rows(analysis(*year)))


def test_parallel_text_parts_concatenate_in_byte_order(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "agi_lines")
    space = cleaning_jobs.TableSpace(output_root=scratch, database="hearth_parts")
    out = cleaning_jobs.clean_income_job(spark, lines, space, single_text_file=False)
    assert_same_rows(_rows(out.clean), _rows(cleaning.clean_income(lines)))
    for year in [2016, 2018]:
        parts = sorted(glob.glob(f"{scratch}/hearth_parts/income_clean_text/*/tax_year={year}/part-*"))
        text = []
        for part in parts:
            with open(part, "rb") as fh:
                text += fh.read().splitlines()
        assert text and text == sorted(text)


@pytest.mark.parametrize("analyse", ["cleaned", "given"])
def test_end_to_end_fills_every_output(spark, scratch, analyse):
    folder = data_dir("sf0.01")
    tables = [read_table(spark, folder, n) for n in ["agi_lines", "inventory_lines", "agi_zip", "inventory_zip"]]
    database = f"hearth_e2e_{analyse}"
    summary = {r["output"]: r["rows"] for r in
               batch.affordability_end_to_end(spark, *tables, scratch, database=database, analyse=analyse).collect()}
    for table in ["income_clean", "income_clean_text", "income_rejects",
                  "listings_clean", "listings_clean_text", "listings_rejects"]:
        assert summary[f"{database}.{table}"] > 0, table
    # The whole listing history is cleaned, not one year of it.
    assert summary[f"{database}.listings_clean"] == cleaning.clean_listings(tables[1], "000000", "999999").count()
    assert summary[f"{database}.income_clean"] == cleaning.clean_income(tables[0]).count()
    for name in ["least_affordable_states", "regress_price", "price_features", "record_count_audit"]:
        assert summary[name] > 0, name
    for name in ["zip_price_trend", "state_price_trend"]:
        trend = spark.read.parquet(glob.glob(f"{scratch}/end_to_end/*/descriptive/*/{name}")[0])
        assert trend.select("year").distinct().count() > 1 and trend.where("change IS NOT NULL").count() > 0
