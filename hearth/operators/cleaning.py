"""Cleaning raw tax-statistics and listing lines into typed tables.

Both cleaners split a line on commas (quotes ignored), keep the lines that
pass their checks, project a few pieces by position, and collapse
identical projections while counting the copies.  Counting happens on the
projected *text*, before any conversion, so '120' and '120.0' stay separate
rows while lines that differ only in unused fields collapse.  Conversion to
typed columns comes last.

A line is split only as far as the last position read (``leading_pieces``);
the field-count check ``has_pieces`` still counts the whole line, trailing
empty pieces excluded.

The grouping is a hash aggregate with a map-side partial count, so repeated
lines collapse inside each task before the shuffle, and one heavily repeated
line costs one row per task rather than a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth import defaults
from hearth.functions import (
    has_pieces,
    is_valid_zip,
    join_fields,
    leading_pieces,
    pad_zip,
    passes_text_zip_rule,
    piece,
    strip_marker,
    to_double,
    to_int,
    utf8_bytes,
    word_count,
)
from hearth.schemas import INCOME_COLUMNS, INCOME_MEASURES, LISTING_COLUMNS, LISTING_MEASURES

# Zero-based comma positions of the kept income fields in a raw tax-statistics
# line, in output order: zipcode, state, agi_stub, n1, total_income,
# state_and_local, real_estate, num_paid, paid_amount, taxable_amount.
INCOME_POSITIONS = [2, 1, 3, 4, 22, 70, 74, 79, 80, 96]
# A kept income line has at least this many pieces (the last kept one is 96).
INCOME_MIN_PIECES = 97

# Zero-based comma positions of the kept listing fields, counting the comma
# inside the quoted place name, in output order: date_col, zipcode,
# median_listing_price, active_listing_count, median_per_sq_ft, median_sq_ft,
# avg_listing_price, total_listing_count.
LISTING_POSITIONS = [0, 1, 5, 8, 26, 29, 32, 35]
# A kept listing line has at least this many pieces (the last kept one is 35).
LISTING_MIN_PIECES = 36
# First field of a listing header line.
LISTING_HEADER = "month_date_yyyymm"

_PIECES = "_pieces"


def _income_pieces(lines: DataFrame) -> DataFrame:
    return lines.select("value", "tax_year", leading_pieces(F.col("value"), INCOME_MIN_PIECES).alias(_PIECES))


def _income_reason(pieces: Column, zip_rule: str) -> Column:
    zip_text = piece(pieces, 2)
    if zip_rule == "numeric":
        zip_ok = is_valid_zip(zip_text)
    elif zip_rule == "text":
        zip_ok = passes_text_zip_rule(zip_text)
    else:
        raise ValueError(f"unknown zip_rule {zip_rule!r}; use 'numeric' or 'text'")
    return (
        F.when(~has_pieces(pieces, INCOME_MIN_PIECES), F.lit("short"))
        .when(~zip_ok, F.lit("bad_zip"))
    )


def income_projection(lines: DataFrame, zip_rule: str = "numeric") -> DataFrame:
    """Kept income lines as their projected text pieces plus ``tax_year``.

    ``zip_rule='numeric'`` keeps ZIPs of 1 to 5 digits numbering 1..99998;
    ``'text'`` keeps ZIPs with '0' < zip < '99999' as plain text comparison.
    """
    parsed = _income_pieces(lines)
    kept = parsed.where(_income_reason(F.col(_PIECES), zip_rule).isNull())
    return kept.select(
        "tax_year",
        *[piece(F.col(_PIECES), i).alias(name) for name, i in zip(INCOME_COLUMNS, INCOME_POSITIONS)],
    )


def count_income_copies(projected: DataFrame) -> DataFrame:
    """One row per tax year and distinct projected text, with ``dup_count``."""
    return projected.groupBy("tax_year", *INCOME_COLUMNS).agg(F.count(F.lit(1)).alias("dup_count"))


def income_text_line(counted: DataFrame) -> Column:
    """The counted-text line of a grouped income row: text, a tab, the count."""
    return F.concat(
        join_fields([F.col(c) for c in INCOME_COLUMNS]), F.lit("\t"), F.col("dup_count").cast("string")
    )


def type_income(counted: DataFrame, pad: bool = True) -> DataFrame:
    """Convert grouped income text to the typed income columns."""
    zipcode = pad_zip(F.col("zipcode")) if pad else F.col("zipcode")
    return counted.select(
        zipcode.alias("zipcode"),
        F.col("state"),
        to_int(F.col("agi_stub")).alias("agi_stub"),
        *[to_double(F.col(c)).alias(c) for c in INCOME_MEASURES],
        F.col("tax_year"),
        F.col("dup_count"),
    )


def clean_income(lines: DataFrame, zip_rule: str = "numeric") -> DataFrame:
    """Clean raw income lines (``value``, ``tax_year``) into the typed table.

    Keeps lines with at least 97 pieces and a valid ZIP in piece 2, projects
    the ten income fields, collapses identical projections per tax year with
    their copy count, and only then converts: ZIPs padded to five characters,
    ``agi_stub`` an int, measures doubles with non-numbers as null.
    With ``zip_rule='text'`` a plain text comparison (as in earlier
    published counts) decides the ZIP test and ZIPs stay exactly as written.
    """
    counted = count_income_copies(income_projection(lines, zip_rule))
    return type_income(counted, pad=(zip_rule == "numeric"))


def clean_income_string_zip_rule(lines: DataFrame) -> DataFrame:
    """``clean_income`` with the text-comparison ZIP test of earlier published counts, ZIPs unpadded."""
    return clean_income(lines, zip_rule="text")


def income_line_rejects(lines: DataFrame, zip_rule: str = "numeric") -> DataFrame:
    """Every raw income line the cleaner drops, with ``reason`` 'short' or 'bad_zip'."""
    parsed = _income_pieces(lines)
    reason = _income_reason(F.col(_PIECES), zip_rule)
    return parsed.select("value", "tax_year", reason.alias("reason")).where(F.col("reason").isNotNull())


def _listing_reason(pieces: Column, start: str, end: str) -> Column:
    month = piece(pieces, 0)
    return (
        F.when(~has_pieces(pieces, LISTING_MIN_PIECES), F.lit("short"))
        .when(month == F.lit(LISTING_HEADER), F.lit("header"))
        .when(~F.coalesce(month.between(F.lit(start), F.lit(end)), F.lit(False)), F.lit("out_of_range"))
    )


def listing_projection(
    lines: DataFrame, start: str = defaults.LISTING_START, end: str = defaults.LISTING_END
) -> DataFrame:
    """Kept listing lines as their eight projected pieces with '*' removed."""
    parsed = lines.select(leading_pieces(F.col("value"), LISTING_MIN_PIECES).alias(_PIECES))
    kept = parsed.where(_listing_reason(F.col(_PIECES), start, end).isNull())
    return kept.select(
        *[
            strip_marker(piece(F.col(_PIECES), i)).alias(name)
            for name, i in zip(LISTING_COLUMNS, LISTING_POSITIONS)
        ]
    )


def count_listing_copies(projected: DataFrame) -> DataFrame:
    """One row per distinct stripped projection, with ``dup_count``."""
    return projected.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("dup_count"))


def listing_text_line(counted: DataFrame) -> Column:
    """The counted-text line of a grouped listing row: text, a tab, the count."""
    return F.concat(
        join_fields([F.col(c) for c in LISTING_COLUMNS]), F.lit("\t"), F.col("dup_count").cast("string")
    )


def type_listings(counted: DataFrame) -> DataFrame:
    """Convert grouped listing text to the typed listing columns."""
    return counted.select(
        to_int(F.col("date_col")).alias("date_col"),
        pad_zip(F.col("zipcode")).alias("zipcode"),
        *[to_double(F.col(c)).alias(c) for c in LISTING_MEASURES],
        F.col("dup_count"),
    )


def clean_listings(
    lines: DataFrame, start: str = defaults.LISTING_START, end: str = defaults.LISTING_END
) -> DataFrame:
    """Clean raw listing lines (``value``) into the typed monthly table.

    Keeps lines with at least 36 pieces that are not headers and whose month
    text lies in ``start..end`` (character comparison), projects eight
    pieces, deletes every '*', collapses identical results with their copy
    count, then converts: ``date_col`` int, ZIPs of 1 to 5 digits padded,
    measures doubles with non-numbers as null.
    """
    return type_listings(count_listing_copies(listing_projection(lines, start, end)))


def listing_line_rejects(
    lines: DataFrame, start: str = defaults.LISTING_START, end: str = defaults.LISTING_END
) -> DataFrame:
    """Every raw listing line the cleaner drops, with the first reason that applies."""
    parsed = lines.select("value", leading_pieces(F.col("value"), LISTING_MIN_PIECES).alias(_PIECES))
    reason = _listing_reason(F.col(_PIECES), start, end)
    return parsed.select("value", reason.alias("reason")).where(F.col("reason").isNotNull())


def income_counted_lines(lines: DataFrame) -> DataFrame:
    """Cleaned income as counted-text lines (``tax_year``, ``line``)."""
    counted = count_income_copies(income_projection(lines))
    return counted.select("tax_year", income_text_line(counted).alias("line"))


def listing_counted_lines(
    lines: DataFrame, start: str = defaults.LISTING_START, end: str = defaults.LISTING_END
) -> DataFrame:
    """Cleaned listings as counted-text lines (``line``)."""
    counted = count_listing_copies(listing_projection(lines, start, end))
    return counted.select(listing_text_line(counted).alias("line"))


def duplicate_rows(cleaned: DataFrame, min_copies: int = 2) -> DataFrame:
    """Cleaned rows that came from at least ``min_copies`` raw lines."""
    return cleaned.where(F.col("dup_count") >= min_copies)


def sorted_income_lines(lines: DataFrame) -> DataFrame:
    """Every raw income line as it fares: kept ones projected, dropped ones whole with their ``reason``.

    Needs no shuffle, so it serves batches and streams alike.
    """
    parsed = _income_pieces(lines)
    pieces, reason = F.col(_PIECES), _income_reason(F.col(_PIECES), "numeric")
    keys = [(name, piece(pieces, i)) for name, i in zip(INCOME_COLUMNS, INCOME_POSITIONS)]
    return _sorted_lines(parsed, reason, keys, ["tax_year"])


def sorted_listing_lines(lines: DataFrame, start: str = defaults.LISTING_START, end: str = defaults.LISTING_END) -> DataFrame:
    """Every raw listing line as it fares: kept ones projected and stripped, dropped ones whole with their ``reason``."""
    parsed = lines.select("value", leading_pieces(F.col("value"), LISTING_MIN_PIECES).alias(_PIECES))
    pieces, reason = F.col(_PIECES), _listing_reason(F.col(_PIECES), start, end)
    keys = [(name, strip_marker(piece(pieces, i))) for name, i in zip(LISTING_COLUMNS, LISTING_POSITIONS)]
    return _sorted_lines(parsed, reason, keys, [])


def _sorted_lines(parsed: DataFrame, reason: Column, keys: list[tuple[str, Column]], carried: list[str]) -> DataFrame:
    kept = reason.isNull()
    return parsed.select(*[F.when(kept, col).alias(name) for name, col in keys], F.when(~kept, F.col("value")).alias("value"),
                         reason.alias("reason"), kept.alias("kept"), *carried)


def _line_groups(parsed: DataFrame, reason: Column, keys: list[tuple[str, Column]]) -> DataFrame:
    kept = reason.isNull()
    sized = parsed.select(kept.alias("kept"), *[F.when(kept, col).alias(name) for name, col in keys],
                          word_count(F.col("value")).alias("_words"), (utf8_bytes(F.col("value")) + 1).alias("_bytes"))
    return sized.groupBy("kept", *[name for name, _ in keys]).agg(
        F.count(F.lit(1)).alias("dup_count"), F.sum("_words").alias("raw_words"), F.sum("_bytes").alias("raw_bytes"))


def income_line_groups(lines: DataFrame) -> DataFrame:
    """One pass over raw income lines: every kept projection with its copies, and all dropped lines together.

    Rows with ``kept`` true are exactly the groups of ``clean_income`` (tax year
    and projected text, with ``dup_count``).  Each group also carries the word and
    byte totals of its raw lines, so audits read the raw lines once.
    """
    parsed = _income_pieces(lines)
    pieces = F.col(_PIECES)
    keys = [("tax_year", F.col("tax_year"))] + [
        (name, piece(pieces, i)) for name, i in zip(INCOME_COLUMNS, INCOME_POSITIONS)]
    return _line_groups(parsed, _income_reason(pieces, "numeric"), keys)


def listing_line_groups(lines: DataFrame, start: str = defaults.LISTING_START, end: str = defaults.LISTING_END) -> DataFrame:
    """One pass over raw listing lines: every kept stripped projection with its copies, and all dropped lines together."""
    parsed = lines.select("value", leading_pieces(F.col("value"), LISTING_MIN_PIECES).alias(_PIECES))
    pieces = F.col(_PIECES)
    keys = [(name, strip_marker(piece(pieces, i))) for name, i in zip(LISTING_COLUMNS, LISTING_POSITIONS)]
    return _line_groups(parsed, _listing_reason(pieces, start, end), keys)


def kept_groups(groups: DataFrame, columns: list[str]) -> DataFrame:
    """The kept projections of a line-groups frame with their ``dup_count``."""
    return groups.where(F.col("kept")).select(*columns, "dup_count")
