"""Every job with a reference DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import re

import pytest

from hearth import entrypoints
from hearth.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, data_dir, duckdb_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    sql = reference_sql(name)
    expected = duckdb_rows(sql, folder)
    actual = [tuple(r) for r in getattr(entrypoints, name)(spark, folder).collect()]
    # A statement that ends in ORDER BY states an order, which the job must keep.
    assert_same_rows(actual, expected, ordered=bool(re.search(r"ORDER BY[^()]*$", sql.strip(), re.IGNORECASE)))


def test_every_reference_statement_has_a_job():
    for name in reference_sql_names():
        assert callable(getattr(entrypoints, name, None)), name
