"""Ordering helpers: explicit null placement and deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(*names: str) -> list[Column]:
    """Ascending, nulls last, for each column."""
    return [F.col(n).asc_nulls_last() for n in names]


def desc(*names: str) -> list[Column]:
    """Descending, nulls last, for each column."""
    return [F.col(n).desc_nulls_last() for n in names]


def first_rows(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order``; every row, sorted, when ``k`` is None.

    With a ``k`` Spark plans a distributed top-k (each task keeps its best
    ``k``; one small merge), never a full sort.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def preview(df: DataFrame, n: int, order: Sequence[str] | None = None, from_end: bool = False) -> DataFrame:
    """The first (or, with ``from_end``, the last) ``n`` rows in a stated order, returned in that order.

    ``order`` defaults to every column, so a preview is repeatable.  Taking
    from the end is a top-k in reverse order, re-sorted forward; only ``n``
    rows are ever sorted together.
    """
    names = list(order) if order else df.columns
    if not from_end:
        return first_rows(df, asc(*names), n)
    last = first_rows(df, [F.col(c).desc_nulls_first() for c in names], n)
    return last.orderBy(*asc(*names))
