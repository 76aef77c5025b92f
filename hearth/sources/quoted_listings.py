"""The listing history read as quoted CSV, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions import pad_zip, strip_marker, to_double
from hearth.schemas import LISTING_MEASURES

FIELDS = 41
HEADER = "month_date_yyyymm"
# Fields, from zero, of the columns kept: month, postal code, place name, then the six measures.
MONTH, ZIPCODE, NAME = 0, 1, 2
MEASURES = dict(zip(LISTING_MEASURES, [4, 7, 25, 28, 31, 34], strict=True))


def read_quoted_listings(lines: DataFrame) -> DataFrame:
    """Parse every line (``value``) of the listing history; malformed ones are kept apart, whole.

    A comma inside a quoted field is part of it, so a place name with or without one
    never shifts other values.  A doubled quote in such a field means one quote, and a
    backslash is an ordinary character.  Empty lines and headers give no row.

    A line is malformed unless its quotes close, it has 41 fields and the first is a
    month of six digits: then ``malformed`` holds the line and all other columns are
    null.  Postal codes of up to five digits are padded to five, '*' is deleted from
    measures, and a measure that is no number is null.
    """
    schema = ", ".join(f"f{i} string" for i in range(FIELDS)) + ", broken string"
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"}
    parsed = lines.where("value <> ''").select("value", F.from_csv("value", schema, options).alias("f"))
    parsed = parsed.where(~F.col("f.f0").eqNullSafe(HEADER))

    def field(index: int):
        return F.nullif(F.col(f"f.f{index}"), F.lit(""))

    closed = F.pmod(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))), F.lit(2)) == 0
    fine = F.coalesce(closed & F.col("f.broken").isNull() & F.col("f.f0").rlike("^[0-9]{6}$"), F.lit(False))
    found = {
        "date_col": field(MONTH).try_cast("int"), "zipcode": pad_zip(field(ZIPCODE)), "zip_name": field(NAME),
        **{name: to_double(strip_marker(field(i))) for name, i in MEASURES.items()}}
    return parsed.select(*[F.when(fine, value).alias(name) for name, value in found.items()], F.when(~fine, F.col("value")).alias("malformed"))
