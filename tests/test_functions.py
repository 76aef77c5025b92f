"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearth.functions import (
    double_text,
    has_pieces,
    is_valid_zip,
    leading_pieces,
    pad_zip,
    passes_text_zip_rule,
    to_double,
    to_int,
)

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

texts = st.one_of(
    st.from_regex(r"[+-]?[0-9]{0,6}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?", fullmatch=True),
    st.sampled_from(["", "--", "NaN", "Infinity", "1e999", "12d", " 1", "0x10", "00000", "99999", "100000",
                     "1x", "zipcode", "0", "1", "99998", "01100", "1100"]),
    st.text(alphabet="0123456789.,-x ", max_size=8),
)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _python_double(t: str):
    if not NUMBER.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def _python_valid_zip(t: str) -> bool:
    return bool(re.fullmatch(r"[0-9]{1,5}", t)) and 1 <= int(t) <= 99998


def _pieces(t: str) -> int:
    pieces = t.split(",")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return len(pieces)


@SETTINGS
@given(st.lists(texts, min_size=50, max_size=200))
def test_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    t = F.col("t")
    rows = df.select(
        "t", to_double(t).alias("d"), to_int(t).alias("i"), is_valid_zip(t).alias("zip"),
        passes_text_zip_rule(t).alias("text_zip"), pad_zip(t).alias("pad"),
        *[has_pieces(leading_pieces(t, n), n).alias(f"p{n}") for n in (1, 2, 3)],
    ).collect()
    for r in rows:
        text = r["t"]
        expected = _python_double(text)
        assert r["d"] == expected, text
        whole = expected is not None and expected == math.floor(expected) and -(2**31) <= expected < 2**31
        assert r["i"] == (int(expected) if whole else None), text
        assert r["zip"] == _python_valid_zip(text), text
        assert r["text_zip"] == ("0" < text < "99999"), text
        assert r["pad"] == (text.zfill(5) if re.fullmatch(r"[0-9]{1,5}", text) else text), text
        for n in (1, 2, 3):
            assert r[f"p{n}"] == (_pieces(text) >= n), text


@SETTINGS
@given(st.lists(st.one_of(st.integers(-10**9, 10**9).map(float),
                          st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 3))),
                min_size=20, max_size=100))
def test_double_text_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", double_text(F.col("x")).alias("s")).collect():
        assert float(r["s"]) == r["x"]
        if r["x"] == math.floor(r["x"]):
            assert r["s"].endswith(".0") and "E" not in r["s"]
