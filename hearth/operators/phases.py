"""The best cut of a series into phases of steady growth."""

from __future__ import annotations

import numpy as np

# What a phase costs beside its squared distances, and its least number of points.
PHASE_COST = 0.02
LEAST_POINTS = 6
# Costs closer than this are equal.
EQUAL = 1e-10


def straight_costs(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of every run ``i..j`` (inclusive) from its own least-squares line, and the line's slope."""
    t, p = at - at.mean(), values - values.mean()
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (np.ones(len(t)), t, p, t * t, t * p, p * p)]
    n, st, sp, stt, stp, spp = (s[None, 1:] - s[:-1, None] for s in sums)
    n = np.maximum(n, 1)
    across, along, up = stt - st * st / n, stp - st * sp / n, spp - sp * sp / n
    slope = np.divide(along, across, out=np.zeros_like(along), where=across > 1e-9)
    return np.maximum(up - slope * along, 0.0), slope


def best_phases(at: np.ndarray, values: np.ndarray, cost: float = PHASE_COST, least: int = LEAST_POINTS) -> list[tuple[int, int, float]]:
    """First point, last point and slope of each phase of the cheapest cut.

    Ties go to fewer phases, then to earlier cuts.  A series too short for two phases is one.
    """
    n = len(at)
    distances, slope = straight_costs(at, values)
    if n < 2 * least:
        return [(0, n - 1, slope[0, n - 1])]
    # For each start, the cheapest way to the end, its number of phases and where its first phase stops.
    total, phases, stop = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[n] = 0.0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        costs = cost + distances[i, ends - 1] + total[ends]
        cheap = np.flatnonzero(costs <= costs.min() + EQUAL)
        pick = cheap[np.argmin(phases[ends[cheap]])]
        total[i], phases[i], stop[i] = costs[pick], phases[ends[pick]] + 1, ends[pick]
    found, i = [], 0
    while i < n:
        found.append((i, stop[i] - 1, slope[i, stop[i] - 1]))
        i = stop[i]
    return found
