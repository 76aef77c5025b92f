"""Listing lines read as quoted CSV agree with Python's csv module, and deliveries merge by month and ZIP."""

from __future__ import annotations

import csv

import pytest

from hearth.plans import deliveries
from hearth.plans.cleaning_jobs import TableSpace
from hearth.schemas import LISTING_TABLE
from hearth.sources import read_table
from hearth.sources.quoted_listings import read_quoted_listings
from tests.compare import assert_same_rows, data_dir


def _number(text):
    try:
        return float(text.replace("*", ""))
    except ValueError:
        return None


def _plainly(line):
    """The row of one line by Python's csv module; None for lines without one."""
    if not line:
        return None
    fields = next(csv.reader([line]))
    if fields[0] == "month_date_yyyymm":
        return None
    if line.count('"') % 2 or len(fields) != 41 or not (len(fields[0]) == 6 and fields[0].isdigit()):
        return (None,) * 9 + (line,)
    zipcode = fields[1].zfill(5) if fields[1].isdigit() else fields[1] or None
    return (int(fields[0]), zipcode, fields[2] or None, *[_number(fields[i]) for i in (4, 7, 25, 28, 31, 34)], None)


def _line(name='"ashton, ma"', month="201801", zipcode="1100", price="250000.0", fields=41):
    """A made-up listing line."""
    values = [month, zipcode, name, "", price, *[str(i) for i in range(5, 40)], ""]
    return ",".join(values[:fields])


MADE_UP = [
    _line(), _line('"unknown"'), _line("plain"), _line('"say ""hi"", twice, ma"'), _line('"back\\slash, ma"'), _line('""'), _line('"é, ü"'),
    _line('"open'), _line('"open, ma'), _line(fields=40), _line(fields=3), _line() + ",", _line(month="2018-01"), _line(month=""), _line(price="1*2*"),
    _line(price="--"), _line(zipcode="x"), _line(zipcode=""), _line(month="month_date_yyyymm"), "", " ", "a note without commas"]


@pytest.mark.parametrize("scale", ["made up", "odd", "sf0.01"])
def test_lines_read_as_by_the_csv_module(spark, scale):
    lines = spark.createDataFrame([(x,) for x in MADE_UP], "value string") if scale == "made up" else read_table(spark, data_dir(scale), "inventory_lines")
    expected = [row for (line,) in lines.collect() if line is not None and (row := _plainly(line))]
    found = read_quoted_listings(lines)
    assert found.columns == ["date_col", "zipcode", "zip_name", *LISTING_TABLE.fieldNames()[2:], "malformed"]
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_a_delivery_replaces_its_months_and_zips(spark, scratch):
    loaded = spark.createDataFrame([(201801, "01100", 1.0, 1.0, None, None, None, None)] * 2 + [(201802, "01100", 2.0, None, None, None, None, None)] * 2, LISTING_TABLE)
    space = TableSpace(f"{scratch}/tables", "merge_delivery_test")
    lines = spark.createDataFrame([(_line(),), (_line(),), (_line(price=""),), (_line(zipcode=""),), (_line('"open'),)], "value string")
    deliveries.load_listing_history(spark, loaded, space)
    assert_same_rows([tuple(r) for r in deliveries.merge_listing_delivery(spark, lines.limit(0), space).collect()], [tuple(r) for r in loaded.collect()])
    rest = (7.0, 25.0, 28.0, 31.0, 34.0)
    expected = [(201801, "01100", 250000.0, *rest), (201801, "01100", None, *rest), *[tuple(r) for r in loaded.where("date_col = 201802").collect()]]
    for _ in range(2):
        assert_same_rows([tuple(r) for r in deliveries.merge_listing_delivery(spark, lines, space).collect()], expected)
    assert [r[0] for r in spark.table(space.table("listing_history_malformed")).collect()] == [_line('"open')]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_merged_history_equals_a_plain_merge(spark, scratch, scale):
    loaded, lines = read_table(spark, data_dir(scale), "inventory_zip"), read_table(spark, data_dir(scale), "inventory_lines")
    space = TableSpace(f"{scratch}/tables", f"merge_{scale.replace('.', '_')}_test")
    deliveries.load_listing_history(spark, loaded, space)
    parsed = [row for (line,) in lines.collect() if line is not None and (row := _plainly(line))]
    new = {(*r[:2], *r[3:9]) for r in parsed if r[9] is None and r[1] is not None}
    keys = {r[:2] for r in new}
    expected = [*new, *[tuple(r) for r in loaded.collect() if tuple(r)[:2] not in keys]]
    assert_same_rows([tuple(r) for r in deliveries.merge_listing_delivery(spark, lines, space).collect()], expected)
