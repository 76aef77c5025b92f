"""ZIP code tests and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ONE_TO_FIVE_DIGITS = "^[0-9]{1,5}$"


def is_five_digit_text(zip_text: Column) -> Column:
    """True when the text is 1 to 5 ASCII digits."""
    return zip_text.rlike(_ONE_TO_FIVE_DIGITS)


def is_valid_zip(zip_text: Column) -> Column:
    """1 to 5 ASCII digits whose number is 1 to 99998.

    Rejects headers, state totals (0), unassigned ZIPs (99999), '00000',
    six-digit and non-numeric values.  Null or empty text is invalid.
    """
    return F.coalesce(
        is_five_digit_text(zip_text) & zip_text.try_cast("int").between(1, 99998),
        F.lit(False),
    )


def passes_text_zip_rule(zip_text: Column, low: str = "0", high: str = "99999") -> Column:
    """Text-comparison ZIP test: low < text < high, character by character (earlier published counts)."""
    return F.coalesce((zip_text > F.lit(low)) & (zip_text < F.lit(high)), F.lit(False))


def pad_zip(zip_text: Column) -> Column:
    """Left-pad 1 to 5 digit ZIPs with zeros to 5 characters; other text unchanged."""
    return F.when(is_five_digit_text(zip_text), F.lpad(zip_text, 5, "0")).otherwise(zip_text)


def zip_in_range(zip_col: Column, low: str, high: str) -> Column:
    """Inclusive ZIP range on the stored 5-character text (pushes down to the scan)."""
    return zip_col.between(F.lit(low), F.lit(high))
