"""Jobs over delivered text files, replaced years, chosen analyses and price factors."""

from __future__ import annotations

import inspect
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.operators import cleaning
from hearth.plans import chosen, deliveries, national, regional
from hearth.plans.cleaning_jobs import TableSpace
from hearth.sources import read_table
from tests.compare import assert_same_rows, data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _tables(spark, scale="sf0.01"):
    return read_table(spark, data_dir(scale), "agi_zip"), read_table(spark, data_dir(scale), "inventory_zip")


def test_states_from_text_files(spark, scratch):
    income, listings = (read_table(spark, data_dir("sf0.01"), t) for t in ("agi_lines", "inventory_lines"))
    for (year,) in income.select("tax_year").distinct().collect():
        # A year's lines may come in several files.
        for part in range(2):
            rows = income.where((F.col("tax_year") == year) & (F.pmod(F.hash("value"), F.lit(2)) == part))
            rows.select("value").write.text(f"{scratch}/in/income_{year}_{part}.csv")
    listings.write.text(f"{scratch}/listings")
    space = TableSpace(f"{scratch}/tables", "text_files_test")
    found = deliveries.affordability_from_text_files(spark, f"{scratch}/in", f"{scratch}/listings", space)
    expected = national.state_years_to_buy_by_year(
        cleaning.clean_income(income), cleaning.clean_listings(listings, "000000", "999999"))
    assert found.columns == ["year", "state", "a", "m", "diff", "years"] and len({r["year"] for r in found.collect()}) > 1
    assert_same_rows(_rows(found), _rows(expected))
    # '2018-06' lies in a range over all years but is no month, so it enters no year's figures.
    odd_months = cleaning.clean_listings(listings, "000000", "999999").where("date_col IS NULL")
    assert odd_months.count() > 0


def test_years_in_file_names(spark, scratch):
    import gzip

    from hearth.sources.files import read_yearly_lines

    for name in ("income_2018.csv", "17income.txt", "98income.csv", "y2016.csv.gz"):
        with (gzip.open if name.endswith("gz") else open)(f"{scratch}/{name}", "wt") as file:
            file.write(f"{name}\n")
    assert {r["value"]: r["tax_year"] for r in read_yearly_lines(spark, scratch).collect()} == {
        "income_2018.csv": 2018, "17income.txt": 2017, "98income.csv": 1998, "y2016.csv.gz": 2016}
    assert {r["tax_year"] for r in read_yearly_lines(spark, f"{scratch}/", r"/[^/]*?(\d\d)[^/]*$").collect()} == {2020, 2017, 1998}
    with open(f"{scratch}/notes.txt", "w") as file:
        file.write("1\n")
    with pytest.raises(Exception, match="no tax year in the name of"):
        read_yearly_lines(spark, scratch).collect()


@pytest.mark.parametrize("name", sorted(chosen.ANALYSES))
def test_every_analysis_takes_another_year(spark, name):
    income, listings = _tables(spark)
    parameters = {"year": 2019} if "year" in inspect.signature(chosen.ANALYSES[name][0]).parameters else {}
    found = chosen.run_chosen_analyses(income, listings, [chosen.Request(name, parameters)])
    assert found.columns == ["request", "query", "zipcode", "state", "value"] and found.count() > 0


def test_replacing_a_year_leaves_the_others(spark, scratch):
    loaded, lines = read_table(spark, data_dir("odd"), "agi_zip"), read_table(spark, data_dir("odd"), "agi_lines")
    space = TableSpace(f"{scratch}/tables", "replace_year_test")
    deliveries.load_income_history(spark, loaded, space)
    year = lines.where("value LIKE '%,%'").first()["tax_year"]
    delivered = cleaning.clean_income(lines.where(F.col("tax_year") == year)).drop("dup_count")
    expected = _rows(loaded.where(F.col("tax_year") != year).unionByName(delivered))
    for _ in range(2):
        assert_same_rows(_rows(deliveries.replace_income_year(spark, lines, space, year)), expected)
    emptied = deliveries.replace_income_year(spark, lines.limit(0), space, year)
    assert_same_rows(_rows(emptied), _rows(loaded.where(F.col("tax_year") != year)))


def test_chosen_analyses_do_not_disturb_each_other(spark):
    income, listings = _tables(spark)
    rows = _rows(chosen.run_chosen_analyses(income, listings))
    gaps = _rows(regional.region_gross_gap(income, listings, ("10001", "14975"), k=None).select("zipcode", "state", "diff"))
    assert_same_rows([r[2:] for r in rows if r[0] == 1], gaps)
    assert {r[0] for r in rows} == set(range(1, 7)) and all(r[4] is None for r in rows if r[1] == "state_zipcodes")
    one = chosen.run_chosen_analyses(income, listings, [chosen.Request("state_zipcodes", {"state": "CA"})])
    assert_same_rows([r[1:] for r in rows if r[0] == 5], [r[1:] for r in _rows(one)])
    with pytest.raises(ValueError, match="no parameter colour"):
        chosen.run_analysis(income, listings, "zip_gross_gap", colour="red")
    with pytest.raises(ValueError, match="unknown analysis"):
        chosen.run_analysis(income, listings, "nothing")


def test_bracket_trend_needs_the_calendar_year_before(spark):
    rows = [("NY", 1, 2001, 10.0), ("NY", 2, 2001, 30.0), ("NY", 1, 2002, 5.0), ("NY", 2, 2002, 5.0), ("NY", 1, 2004, 1.0), ("CA", 1, 2002, 0.0)]
    found = regional.state_bracket_mix_trend(spark.createDataFrame(rows, "state string, agi_stub int, tax_year int, n1 double"))
    assert sorted(_rows(found)) == [("CA", 1, 2002, None, None), ("NY", 1, 2001, 25.0, None), ("NY", 1, 2002, 50.0, 25.0),
                                    ("NY", 1, 2004, 100.0, None), ("NY", 2, 2001, 75.0, None), ("NY", 2, 2002, 50.0, -25.0)]
