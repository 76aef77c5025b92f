"""Column expressions shared by the jobs; all run inside the JVM."""

from hearth.functions.numbers import safe_ratio, to_double, to_int
from hearth.functions.text import (
    double_text,
    has_pieces,
    join_fields,
    leading_pieces,
    piece,
    strip_marker,
    utf8_bytes,
    word_count,
)
from hearth.functions.zips import (
    is_five_digit_text,
    is_valid_zip,
    pad_zip,
    passes_text_zip_rule,
    zip_in_range,
)

__all__ = [
    "double_text",
    "has_pieces",
    "leading_pieces",
    "is_five_digit_text",
    "is_valid_zip",
    "join_fields",
    "pad_zip",
    "passes_text_zip_rule",
    "piece",
    "safe_ratio",
    "strip_marker",
    "to_double",
    "to_int",
    "utf8_bytes",
    "word_count",
    "zip_in_range",
]
