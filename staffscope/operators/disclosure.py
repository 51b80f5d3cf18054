"""Hiding small groups of a table so that its totals do not reveal them."""

from __future__ import annotations

import numpy as np

#: Equations are solved in whole numbers modulo this prime.
PRIME = 2**31 - 1


def free_directions(equations: np.ndarray) -> np.ndarray:
    """All ways in which unknowns can change while every equation still adds up.

    ``equations`` has a row per equation and a column per unknown. Returns a
    row per unknown and a column per independent way.
    """
    a = equations.astype(np.int64) % PRIME
    pivots, row = [], 0
    for column in range(a.shape[1]):
        at = row + np.flatnonzero(a[row:, column])[:1]
        if not len(at):
            continue
        a[[row, at[0]]] = a[[at[0], row]]
        a[row] = a[row] * pow(int(a[row, column]), -1, PRIME) % PRIME
        others = np.flatnonzero(a[:, column])
        others = others[others != row]
        a[others] = (a[others] - a[others, column, None] * a[row]) % PRIME
        pivots.append(column)
        row += 1
        if row == len(a):
            break
    free = np.setdiff1d(np.arange(a.shape[1]), pivots)
    out = np.zeros((a.shape[1], len(free)), np.int64)
    out[free, np.arange(len(free))] = 1
    out[pivots] = -a[:row][:, free] % PRIME
    return out


def hidden_counts(counts: np.ndarray, equations: np.ndarray, least: int) -> np.ndarray:
    """Which counts to hide: those below ``least`` and as many more as protect them.

    The counts satisfy ``equations @ counts == 0``. At first all are hidden, so
    none can be worked out. Then each count from the largest down is shown
    unless another hidden one would follow from it. Two counts follow from one another
    exactly when they can only change in proportion, and that never ends by showing
    more; so no count is hidden needlessly.
    """
    ways = free_directions(equations)
    hidden = np.ones(len(counts), bool)
    for i in np.argsort(-counts, kind="stable"):
        if counts[i] < least:
            break
        at = np.flatnonzero(ways[i])[0]
        scale = ways[:, at] * pow(int(ways[i, at]), -1, PRIME) % PRIME
        bound = np.flatnonzero(hidden & (scale != 0))
        changed = (ways[bound] - scale[bound, None] * ways[i]) % PRIME
        if np.count_nonzero(~changed.any(axis=1)) > 1:
            continue
        hidden[i] = False
        ways[bound] = changed
        ways = np.delete(ways, at, axis=1)
        ways[i] = 0
    return hidden
