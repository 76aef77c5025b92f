"""Streams over files that land in batches equal the batch jobs over all files, across restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyspark.sql.functions as F

from hearth import streaming
from hearth.operators import cleaning
from hearth.plans import national
from hearth.sources import read_table
from tests.compare import assert_same_rows, data_dir


def _land(df, folder: str, name: str, parts: int, index: int) -> None:
    """Write the rows of one part (by a hash of the row) as a new file in the landing folder."""
    part = df.where((F.abs(F.hash(*df.columns)) % parts) == index)
    part.coalesce(1).write.parquet(f"{folder}/{name}-{index:03d}.parquet")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_income_stream_resumes_without_double_counting(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "agi_lines")
    landing, location = f"{scratch}/landing", streaming.StreamLocation(f"{scratch}/stream")
    source = f"{landing}/agi_lines-*.parquet"
    _land(lines, landing, "agi_lines", 3, 0)
    first = streaming.stream_clean_income(spark, source, location)
    assert sum(r["dup_count"] for r in first.collect()) > 0
    _land(lines, landing, "agi_lines", 3, 1)
    _land(lines, landing, "agi_lines", 3, 2)
    streaming.stream_clean_income(spark, source, location)
    # A restart with nothing new changes nothing.
    current = streaming.stream_clean_income(spark, source, location)
    assert_same_rows(_rows(current), _rows(cleaning.clean_income(lines)))
    assert_same_rows(_rows(streaming.income_stream_rejects(spark, location)), _rows(cleaning.income_line_rejects(lines)))


def _forget_last_commit(location) -> None:
    """Leave the stream's checkpoint as a stop between writing the last batch and committing it does."""
    commits = sorted(Path(location.root, "checkpoints").glob("*/commits/[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)


def _files(location) -> set[str]:
    return {str(p) for name in ("table", "rejects", "folded") for p in Path(location.root, name).rglob("*.parquet")}


def test_a_batch_writes_only_the_years_it_touches(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "agi_lines")
    other = lines.withColumn("tax_year", F.lit(1999)).limit(40)
    landing, location = f"{scratch}/landing", streaming.StreamLocation(f"{scratch}/stream")
    source = f"{landing}/agi_lines-*.parquet"
    _land(lines, landing, "agi_lines", 1, 0)
    streaming.stream_clean_income(spark, source, location)
    first = {p.parent.name for p in Path(location.root, "table").rglob("*.parquet")}
    _land(other, landing, "agi_lines-late", 1, 0)
    current = streaming.stream_clean_income(spark, source, location)
    newest = max(Path(location.root, "table").glob("version=*"))
    assert {p.name for p in newest.glob("tax_year=*")} == {"tax_year=1999"} and "tax_year=1999" not in first
    assert_same_rows(_rows(current), _rows(cleaning.clean_income(lines.unionAll(other))))
    # Reading the table counts nothing.
    assert "Aggregate" not in current._jdf.queryExecution().executedPlan().toString()


def test_replayed_and_half_written_batches_count_once(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "inventory_lines")
    landing, location = f"{scratch}/landing", streaming.StreamLocation(f"{scratch}/stream")
    source = f"{landing}/inventory_lines-*.parquet"
    for i in range(2):
        _land(lines, landing, "inventory_lines", 2, i)
        streaming.stream_clean_listings(spark, source, location)
    # Folders of a batch that stopped halfway lie beside the finished ones.
    for folder in ("table/version=", "rejects/run="):
        done = max(Path(location.root).glob(f"{folder}*"))
        shutil.copytree(done, done.with_name(f"{folder.split('/')[1]}000000002-stopped"))
    # The last batch runs again, split differently: once it is on record, once as if it had stopped before that.
    _forget_last_commit(location)
    before = _files(location)
    streaming.stream_clean_listings(spark, source, location)
    assert _files(location) == before
    last = max(Path(location.root, "folded").glob("*.parquet"), key=lambda p: p.stat().st_mtime_ns)
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()
    _forget_last_commit(location)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        current = streaming.stream_clean_listings(spark, source, location)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert_same_rows(_rows(current), _rows(cleaning.clean_listings(lines)))
    assert_same_rows(_rows(streaming.listing_stream_rejects(spark, location)), _rows(cleaning.listing_line_rejects(lines)))


def test_replayed_and_half_written_results_count_once(spark, scratch):
    rows = read_table(spark, data_dir("odd"), "inventory_zip")
    landing, location = f"{scratch}/landing", streaming.StreamLocation(f"{scratch}/means")
    source = f"{landing}/inventory_zip-*.parquet"
    for i in range(2):
        _land(rows, landing, "inventory_zip", 2, i)
        streaming.stream_zip_listing_means(spark, source, location)
    rows.select("zipcode").limit(3).write.parquet(f"{location.root}/results/000000009-stopped")
    _forget_last_commit(location)
    current = streaming.stream_zip_listing_means(spark, source, location)
    assert_same_rows(_rows(current), _rows(national.zip_listing_means(rows, k=None)))


def test_income_lines_lie_in_folders_by_year(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "agi_lines")
    landing, location = f"{scratch}/landing", streaming.StreamLocation(f"{scratch}/stream")
    _land(lines, landing, "agi_lines", 1, 0)
    current = streaming.stream_clean_income(spark, f"{landing}/agi_lines-*.parquet", location)
    plan = current.where("tax_year = 2018")._jdf.queryExecution().executedPlan().toString()
    assert "tax_year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_clean_listings_stream_counts_late_copies(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "inventory_lines")
    landing, location = f"{scratch}/landing", streaming.StreamLocation(f"{scratch}/stream")
    source = f"{landing}/inventory_lines-*.parquet"
    for i in range(2):
        _land(lines, landing, "inventory_lines", 2, i)
        current = streaming.stream_clean_listings(spark, source, location)
    # The same file landing again under a new name repeats every line of it.
    _land(lines, landing, "inventory_lines-again", 2, 0)
    again = lines.where((F.abs(F.hash(*lines.columns)) % 2) == 0)
    current = streaming.stream_clean_listings(spark, source, location)
    assert_same_rows(_rows(current), _rows(cleaning.clean_listings(lines.unionAll(again))))


def test_listing_means_and_line_counts_streams(spark, scratch):
    rows = read_table(spark, data_dir("odd"), "inventory_zip")
    landing = f"{scratch}/landing"
    for i in range(3):
        _land(rows, landing, "inventory_zip", 3, i)
    means = streaming.stream_zip_listing_means(spark, f"{landing}/inventory_zip-*.parquet",
                                               streaming.StreamLocation(f"{scratch}/means"))
    expected = national.zip_listing_means(rows, k=None)
    assert_same_rows(_rows(means), _rows(expected))

    empty_income = f"{scratch}/no_income"
    spark.createDataFrame([], "value string, tax_year int").write.parquet(f"{empty_income}/agi_lines-000.parquet")
    lines = read_table(spark, data_dir("odd"), "inventory_lines")
    _land(lines, landing, "inventory_lines", 1, 0)
    counts = streaming.stream_record_count_audit(
        spark, f"{empty_income}/agi_lines-*.parquet", f"{landing}/inventory_lines-*.parquet",
        streaming.StreamLocation(f"{scratch}/counts"))
    assert sorted(_rows(counts)) == [("income_raw", 0), ("listings_raw", lines.count())]


def test_streams_before_any_file_lands(spark, scratch):
    landing = f"{scratch}/landing"
    spark.createDataFrame([], "value string, tax_year int").write.parquet(f"{landing}/placeholder")
    income = streaming.stream_clean_income(spark, f"{landing}/agi_lines-*.parquet",
                                           streaming.StreamLocation(f"{scratch}/income"))
    assert income.count() == 0
    listings = streaming.stream_clean_listings(spark, f"{landing}/inventory_lines-*.parquet",
                                               streaming.StreamLocation(f"{scratch}/listings"))
    assert listings.count() == 0


def test_continuous_query_handle(spark, scratch):
    rows = read_table(spark, data_dir("odd"), "inventory_zip")
    landing = f"{scratch}/landing"
    _land(rows, landing, "inventory_zip", 2, 0)
    location = streaming.StreamLocation(f"{scratch}/means")
    query = streaming.start_zip_listing_means(spark, f"{landing}/inventory_zip-*.parquet", location)
    try:
        query.processAllAvailable()
        _land(rows, landing, "inventory_zip", 2, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    current = streaming.current_zip_listing_means(spark, location)
    assert_same_rows(_rows(current), _rows(national.zip_listing_means(rows, k=None)))
