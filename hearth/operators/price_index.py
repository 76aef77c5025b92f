"""A price index from the places seen in each month, whichever they are.

Log prices are explained by one effect per place and one per month.  Taking each
place's own mean out leaves a linear system over the months alone.  Every place adds a
small matrix to it, tasks add up those of their places, and each region's system, no
larger than its number of months, is solved on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYSTEM = "region string, months array<int>, matrix binary, side binary, places array<long>"


def _add_up(batches):
    """One system per region for all places of a task."""
    systems = {}
    for batch in batches:
        for region, cells in zip(batch["region"].to_pylist(), batch["cells"].to_pylist(), strict=True):
            months, matrix, side, places = systems.setdefault(region, ({}, np.zeros((16, 16)), np.zeros(16), np.zeros(16, np.int64)))
            at = np.array([months.setdefault(c["month"], len(months)) for c in cells])
            if len(months) > len(side):
                grow = 2 * len(months) - len(side)
                matrix, side, places = np.pad(matrix, (0, grow)), np.pad(side, (0, grow)), np.pad(places, (0, grow))
            n, total = np.array([c["n"] for c in cells], float), np.array([c["total"] for c in cells])
            matrix[np.ix_(at, at)] += np.diag(n) - np.outer(n, n) / n.sum()
            side[at] += total - n * total.sum() / n.sum()
            places[at] += 1
            systems[region] = months, matrix, side, places
    for region, (months, matrix, side, places) in systems.items():
        k = len(months)
        yield pa.RecordBatch.from_arrays(
            [pa.array([region], pa.string()), pa.array([list(months)], pa.list_(pa.int32())), pa.array([matrix[:k, :k].tobytes()], pa.binary()),
             pa.array([side[:k].tobytes()], pa.binary()), pa.array([places[:k].tolist()], pa.list_(pa.int64()))],
            ["region", "months", "matrix", "side", "places"])


def _solve(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Add up a region's systems and set every month beside the earliest one it is linked to."""
    parts = table.to_pylist()
    months = np.array(sorted({m for p in parts for m in p["months"]}))
    matrix, side, places = np.zeros((len(months), len(months))), np.zeros(len(months)), np.zeros(len(months), np.int64)
    for part in parts:
        at = np.searchsorted(months, part["months"])
        matrix[np.ix_(at, at)] += np.frombuffer(part["matrix"]).reshape(len(at), len(at))
        side[at] += np.frombuffer(part["side"])
        places[at] += part["places"]
    linked = np.arange(len(months)) == 0
    while (more := linked | (matrix[linked] < 0).any(axis=0)).sum() > linked.sum():
        linked = more
    effect = np.full(len(months), np.nan)
    effect[0] = 0
    rest = np.flatnonzero(linked)[1:]
    effect[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], side[rest])
    return pa.table({"region": [key[0].as_py()] * len(months), "month": pa.array(months, pa.int32()), "places": places,
                     "price_index": pa.array(100 * np.exp(effect), mask=np.isnan(effect))})


def price_index(prices: DataFrame) -> DataFrame:
    """Per ``region`` and ``month``: ``places`` seen, and the ``price_index``, 100 in the region's earliest month.

    ``prices`` has ``region``, ``place``, ``month`` (int) and a ``price`` above zero; rows may
    repeat.  The index is the exact least-squares solution over all rows, and null for a
    month that no chain of places seen in common months links to the earliest.
    """
    cells = prices.groupBy("region", "place", "month").agg(F.count("*").alias("n"), F.sum(F.ln("price")).alias("total"))
    # A place has one cell per month.
    places = cells.groupBy("region", "place").agg(F.collect_list(F.struct("month", "n", "total")).alias("cells")).select("region", "cells")
    systems = places.mapInArrow(_add_up, _SYSTEM)
    return systems.groupBy("region").applyInArrow(_solve, "region string, month int, places long, price_index double")
