"""A straight line that points far off it cannot bend."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Residuals beyond this many scales count by their size, not by its square.
REACH = 1.35


def robust_line(rows: DataFrame, x: str, y: str, reach: float = REACH, most_passes: int = 100) -> tuple[float, float, float]:
    """Intercept, slope and scale ``s`` that minimise the mean of ``s + s * H((y - line) / s)``.

    ``H(z)`` is ``z**2`` up to ``reach`` and grows evenly beyond.  Every pass is one aggregate
    over the rows: given which points are near the line, and on which side the others lie,
    the best line has a closed form.  The fit moves there, or half the way where that
    overshoots, until it settles.  Both columns must be free of nulls.  A constant ``x``
    gives slope 0.  Points on one line give scale 0.
    """
    first = rows.agg(F.count("*").alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy")).first()
    n = first["n"]
    if not n:
        raise ValueError("cannot fit a line without rows")
    # In units of their own spread both columns stay well-behaved in sums of squares.
    flat = first["sx"] <= 1e-12 * abs(first["x"])
    wide, tall = (1.0 if flat else first["sx"]), first["sy"]
    if tall <= 1e-12 * abs(first["y"]):
        return first["y"], 0.0, 0.0
    u, v = (F.col(x) - first["x"]) / wide, (F.col(y) - first["y"]) / tall
    if flat:
        u = F.lit(0.0)

    def look(a: float, b: float, s: float):
        """The mean loss, and sums over near points and by side over the others."""
        r = v - (F.lit(a) + F.lit(b) * u)
        near = F.abs(r) <= reach * s
        loss = F.when(near, s + r * r / s).otherwise(s + 2 * reach * F.abs(r) - reach * reach * s)
        side = F.when(near, 0.0).otherwise(F.signum(r))
        return rows.agg(F.avg(loss), F.count_if(near), *[F.sum(F.when(near, c)) for c in (u, v, u * u, u * v, v * v)], F.sum(side), F.sum(side * u)).first()

    now, best, least, floor = (0.0, 0.0, 4.0), None, math.inf, 1e-9
    for _ in range(most_passes):
        if best and max(abs(p - q) for p, q in zip(best, now)) < 1e-8:
            break
        loss, near, su, sv, suu, suv, svv, side, side_u = (value or 0.0 for value in look(*now))
        if best and loss > least * (1 + 1e-14):
            # Too far: the way there still led down, so a shorter step does.
            now = tuple((p + q) / 2 for p, q in zip(best, now))
            continue
        best, least = now, loss
        left = n - reach * reach * (n - near)
        normal = np.array([[near, su], [su, suu if not flat else 1.0]])
        if left <= 0 or near < 2 or np.linalg.det(normal) < 1e-12 * near * max(suu, 1e-300):
            now = (now[0], now[1], now[2] * 2)
            continue
        # The line is c + s * d for a scale s, whose own equation is then quadratic.
        c, d = np.linalg.solve(normal, [sv, suv]), np.linalg.solve(normal, [reach * side, reach * side_u])
        squares = max(svv - c @ [sv, suv], 0.0)
        spread = left - d @ normal @ d
        s = math.sqrt(squares / spread) if spread > 0 else now[2] * 2
        if s < floor:
            best = (*c, 0.0)
            break
        now = (*(c + s * d), s)
    a, b, s = (float(p) for p in best)
    slope = 0.0 if flat else b * tall / wide
    return first["y"] + a * tall - slope * first["x"], slope, s * tall
