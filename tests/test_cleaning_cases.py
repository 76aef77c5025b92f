"""Dirty-line cases of the two cleaners, on small made-up lines."""

from __future__ import annotations

import pytest

from hearth.operators import cleaning


def income_line(zipcode: str, state: str = "CA", stub: str = "1", n1: str = "80", fields: int = 166,
                filler: str = "7", overrides: dict[int, str] | None = None) -> str:
    """A made-up raw tax-statistics line with the given used fields."""
    values = [filler] * fields
    values[0], values[1], values[2], values[3], values[4] = "6", state, zipcode, stub, n1
    for pos, val in {22: "1600", 70: "40", 74: "20", 79: "8", 80: "60", 96: "900", **(overrides or {})}.items():
        if pos < fields:
            values[pos] = val
    return ",".join(values)


def listing_line(month: str = "201806", zipcode: str = "90001", price: str = "360000",
                 name: str = '"ashton, ma"', cut: int | None = None, avg: str = "400000") -> str:
    """A made-up raw listing line of 41 CSV columns; the quoted place name usually holds a comma.

    True CSV columns: 0 month, 1 ZIP, 2 name, 4 median price, 7 active count,
    25 price per square foot, 28 square feet, 31 average price, 34 total
    count, 40 empty.  With a comma in the name these are comma pieces 0, 1,
    5, 8, 26, 29, 32 and 35.
    """
    columns = ["0.01"] * 41
    columns[0], columns[1], columns[2], columns[3] = month, zipcode, name, ""
    columns[4], columns[7], columns[25], columns[28] = price, "10", "300", "900"
    columns[31], columns[34], columns[40] = avg, "12", ""
    pieces = ",".join(columns).split(",")
    if cut is not None:
        pieces = pieces[:cut]
    return ",".join(pieces)


@pytest.fixture
def income_lines(spark):
    def make(values: list[str], year: int = 2018):
        return spark.createDataFrame([(v, year) for v in values], "value string, tax_year int")
    return make


@pytest.fixture
def listing_lines(spark):
    def make(values: list[str]):
        return spark.createDataFrame([(v,) for v in values], "value string")
    return make


def test_income_zip_rules(income_lines):
    header = "statefips,state,zipcode,agi_stub," + ",".join(["X"] * 162)
    lines = income_lines([
        header, "", "a prose note line without commas",
        income_line("0"), income_line("99999"), income_line("00000"), income_line("100000"),
        income_line("1x"), income_line(""), income_line("1100"), income_line("90001"),
        income_line("90002", fields=96),
    ])
    rows = {r["zipcode"]: r for r in cleaning.clean_income(lines).collect()}
    assert set(rows) == {"01100", "90001"}
    rejects = {(r["value"][:20], r["reason"]) for r in cleaning.income_line_rejects(lines).collect()}
    reasons = sorted(r for _, r in rejects)
    assert reasons.count("short") == 3  # blank, prose note, 96 fields
    assert reasons.count("bad_zip") == 7  # header, 0, 99999, 00000, 100000, 1x, empty

    text_rule = {r["zipcode"] for r in cleaning.clean_income_string_zip_rule(lines).collect()}
    assert text_rule == {"00000", "100000", "1x", "1100", "90001"}


def test_income_copies_count_on_projected_text(income_lines):
    base = income_line("90001")
    other_unused = income_line("90001", overrides={9: "123"})
    decimal = income_line("90001", n1="80.0")
    empty_measure = income_line("90001", overrides={22: "--"})
    lines = income_lines([base, base, other_unused, decimal, empty_measure])
    rows = cleaning.clean_income(lines).collect()
    by_count = sorted(((r["dup_count"], r["n1"], r["total_income"]) for r in rows), key=repr)
    assert by_count == [(1, 80.0, 1600.0), (1, 80.0, None), (3, 80.0, 1600.0)]
    assert sum(r["dup_count"] for r in rows) == 5


def test_trailing_empty_fields_do_not_count(income_lines):
    line = income_line("90001", fields=97) + ",,,,"
    assert cleaning.clean_income(income_lines([line])).count() == 1
    short = income_line("90001", fields=96) + ",,,,,"
    assert cleaning.clean_income(income_lines([short])).count() == 0


def test_listing_filters_and_markers(listing_lines):
    lines = listing_lines([
        "month_date_yyyymm,postal_code,zip_name," + ",".join(["h"] * 38),
        "",
        listing_line("201801"), listing_line("201812"), listing_line("201712"), listing_line("201901"),
        listing_line("2018-06"), listing_line("201806", price="360000*"), listing_line("201806"),
        listing_line("201806", cut=34), listing_line("201806", cut=35),
        listing_line("201806", zipcode="1100"), listing_line("201806", zipcode="01100"),
    ])
    rows = cleaning.clean_listings(lines).collect()
    counts = sorted((r["date_col"], r["zipcode"], r["dup_count"]) for r in rows)
    assert counts == [(201801, "90001", 1), (201806, "01100", 1), (201806, "01100", 1),
                      (201806, "90001", 2), (201812, "90001", 1)]
    assert all(r["median_listing_price"] == 360000.0 for r in rows)
    reasons = sorted(r["reason"] for r in cleaning.listing_line_rejects(lines).collect())
    assert reasons == ["header", "out_of_range", "out_of_range", "out_of_range", "short", "short", "short"]


def test_unknown_place_name_shifts_positions(listing_lines):
    lines = listing_lines([listing_line("201806", name='"unknown"', avg="111")])
    row = cleaning.clean_listings(lines).collect()[0]
    # Without the comma in the name every later comma-blind position moves one to the left.
    assert row["avg_listing_price"] != 111.0
    assert row["dup_count"] == 1


@pytest.mark.parametrize("count", [1, 3, 36, 97])
def test_bounded_split_counts_like_a_full_split(spark, count):
    from pyspark.sql import functions as F

    from hearth.functions import has_pieces, leading_pieces

    def piece_count(text: str) -> int:
        pieces = text.split(",")
        while pieces and pieces[-1] == "":
            pieces.pop()
        return len(pieces)

    # Made-up lines around the field-count boundaries, trailing empties included.
    texts = ["", ",", ",,,", "a", "a,", "a,,b", "a,,b,,,"]
    for n in [count - 2, count - 1, count, count + 1, count + 3]:
        if n > 0:
            texts += [",".join(["x"] * n), ",".join(["x"] * n) + ",,", ",".join(["x"] * (n - 1) + [""]),
                      ",".join(["x"] * (n - 1) + ["", "y"]), ",".join([""] * n) + ",z"]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    rows = df.select("value", has_pieces(leading_pieces(F.col("value"), count), count).alias("bounded")).collect()
    for r in rows:
        assert (piece_count(r["value"]) >= count) == r["bounded"], r["value"]
