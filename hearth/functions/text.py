"""Text handling for raw comma-separated lines and counted-text output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_pieces(line: Column, count: int) -> Column:
    """The first ``count`` comma pieces of a line, plus one element holding the rest of the line.

    Splitting stops after ``count`` pieces, so a wide line is not cut into
    pieces nobody reads.  Use with ``has_pieces`` and ``piece``.
    """
    return F.split(line, ",", count + 1)


def has_pieces(pieces: Column, count: int) -> Column:
    """True when the line has at least ``count`` pieces once trailing empty pieces are dropped.

    ``pieces`` comes from ``leading_pieces(line, count)``: either piece
    ``count - 1`` is non-empty, or the rest of the line holds something other
    than commas.
    """
    last = F.get(pieces, count - 1)
    rest = F.get(pieces, count)
    return (F.size(pieces) >= count) & (
        (last != F.lit("")) | F.coalesce(rest.rlike("[^,]"), F.lit(False))
    )


def piece(pieces: Column, index: int) -> Column:
    """Zero-based piece of a split line; null when the line is shorter."""
    return F.get(pieces, index)


def join_fields(cols: Iterable[Column]) -> Column:
    """Join values with commas, without quoting; nulls become empty fields."""
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def strip_marker(col: Column, marker: str = "*") -> Column:
    """Delete every occurrence of a one-character marker."""
    return F.translate(col, marker, "")


def double_text(col: Column) -> Column:
    """Shortest decimal text of a double, with '.0' when it is whole, never in scientific notation.

    Spark's own text of a double has the fewest digits that read back as the same
    value, but writes very large and small ones as ``d.ddE±n``; here the point is
    moved to its place among the digits.  Null stays null.
    """
    text = col.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.regexp_extract(text, r"^-?(\d)\.(\d+)E(-?\d+)$", 1)
    rest = F.regexp_replace(F.regexp_extract(text, r"^-?(\d)\.(\d+)E(-?\d+)$", 2), "^0$", "")
    power = F.regexp_extract(text, r"^-?(\d)\.(\d+)E(-?\d+)$", 3).try_cast("int")
    digits = F.concat(whole, rest)
    large = F.concat(F.rpad(digits.substr(F.lit(1), power + 1), power + 1, F.lit("0")), F.lit("."),
                     F.coalesce(F.nullif(digits.substr(power + 2, F.length(digits)), F.lit("")), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~text.contains("E"), text).otherwise(F.concat(sign, F.when(power >= 0, large).otherwise(small)))


def word_count(col: Column) -> Column:
    """Number of maximal runs of characters other than space, tab, CR and LF."""
    return F.regexp_count(col, F.lit("[^ \\t\\r\\n]+"))


def utf8_bytes(col: Column) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(col)
