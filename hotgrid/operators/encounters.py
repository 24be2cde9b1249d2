"""The nearest other vessel, for every vessel and moment.

Moments don't depend on each other, so each is searched on its own. A moment
has one row per vessel at most, however long the tracks are. Its places are
split in halves until a few are left in each leaf, and only leaves that can
hold a nearer vessel are compared: a crowded harbour costs no more per vessel
than the open sea.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hotgrid.functions.sphere import EARTH_RADIUS_M

# Places per leaf at most, and pairs of leaves compared at once.
_LEAF = 8
_PAIRS = 8_192
_NOBODY = np.iinfo(np.int64).max


def nearest_vessels(positions: DataFrame) -> DataFrame:
    """``object_id, epoch_s, other_id, distance_m``: the nearest other vessel at the same moment.

    Distances are whole metres; of equally near vessels the one with the
    smallest id counts. A vessel alone at its moment has no row. ``positions``
    has one row per ``object_id, epoch_s``.
    """
    return positions.select("object_id", "epoch_s", "lon", "lat").groupBy("epoch_s").applyInArrow(
        _nearest_at_moment, "object_id long, epoch_s long, other_id long, distance_m long")


def _nearest_at_moment(rows: pa.Table) -> pa.Table:
    vessel, lon, lat = (rows[c].to_numpy() for c in ("object_id", "lon", "lat"))
    order = np.lexsort((vessel, lat, lon))
    vessel, lon, lat = vessel[order], lon[order], lat[order]
    # Vessels at one place share their search; there, the two smallest ids are enough.
    opens = np.append(True, (lon[1:] != lon[:-1]) | (lat[1:] != lat[:-1]))
    first = np.flatnonzero(opens)
    place, crowd = np.cumsum(opens) - 1, np.diff(np.append(first, len(vessel)))
    second = vessel[np.minimum(first + 1, len(vessel) - 1)]
    metres, other = _nearest_places(lon[first], lat[first], vessel[first], crowd > 1)

    metres, other = metres[place], other[place]
    beside = np.where(vessel == vessel[first][place], second[place], vessel[first][place])
    shared = (crowd[place] > 1) & ((metres > 0) | (beside < other))
    metres, other = np.where(shared, 0, metres), np.where(shared, beside, other)
    found = metres < _NOBODY
    return pa.table({"object_id": vessel[found], "epoch_s": rows["epoch_s"].to_numpy()[order][found],
                     "other_id": other[found], "distance_m": metres[found]})


def _chord2(metres: np.ndarray) -> np.ndarray:
    """Squared straight line through the unit globe between places ``metres`` apart."""
    return (2 * np.sin(np.minimum(metres / (2 * EARTH_RADIUS_M), np.pi / 2))) ** 2


def _whole_metres(chord2: np.ndarray) -> np.ndarray:
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(chord2 / 4, 1))) + 0.5)


def _nearest_places(lon: np.ndarray, lat: np.ndarray, vessel: np.ndarray, shared: np.ndarray) -> tuple:
    """Whole metres to the nearest other place, and the smallest ``vessel`` at that distance.

    All places differ. For ``shared`` ones only places at 0 m are sure to be found.
    """
    n = len(lon)
    depth = max(int(np.ceil(np.log2(n / _LEAF))), 0)
    leaf = -(-n // 2 ** depth)
    # Leaves are equally full; some places come twice for that.
    tree = np.resize(np.arange(n), (1, leaf << depth))
    x, y = np.radians(lon), np.radians(lat)
    at = np.stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)])
    for _ in range(depth):
        spots = at[:, tree]
        widest = np.argmax(spots.max(2) - spots.min(2), axis=0)
        half = np.argpartition(spots[widest, np.arange(len(tree))], tree.shape[1] // 2, axis=1)
        tree = np.take_along_axis(tree, half, axis=1).reshape(2 * len(tree), -1)
    spots, ids = at[:, tree], vessel[tree]

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = sum((axis[a][:, :, None] - axis[b][:, None, :]) ** 2 for axis in spots)
        apart[tree[a][:, :, None] == tree[b][:, None, :]] = np.inf
        return apart

    # The nearest place of the own leaf limits how far each leaf has to look.
    leaves = np.arange(len(tree))
    near = np.concatenate([compare(part, part).min(2) for part in np.split(leaves, leaves[_PAIRS::_PAIRS])])
    reach = np.where(shared[tree], _chord2(0.5), np.maximum(_chord2(_whole_metres(near) + 0.5), near)).max(1)
    low, high = spots.min(2), spots.max(2)
    a = b = np.zeros(1, dtype=np.int64)
    for level in range(1, depth + 1):
        a, b = (2 * a[:, None] + [0, 0, 1, 1]).ravel(), (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        lo, hi = low.reshape(3, 2 ** level, -1).min(2), high.reshape(3, 2 ** level, -1).max(2)
        gap = np.maximum(np.maximum(lo[:, a] - hi[:, b], lo[:, b] - hi[:, a]), 0)
        close = (gap ** 2).sum(0) <= reach.reshape(2 ** level, -1).max(1)[a]
        a, b = a[close], b[close]
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]

    metres, other = np.full(n, _NOBODY), np.full(n, _NOBODY)
    starts = np.searchsorted(a, leaves)
    begin = 0
    while begin < len(leaves):
        # As many leaves as fit, each with all that it is compared with.
        end = max(np.searchsorted(starts, starts[begin] + _PAIRS), begin + 1)
        pairs = slice(starts[begin], starts[end] if end < len(leaves) else len(a))
        apart, group = compare(a[pairs], b[pairs]), starts[begin:end] - starts[begin]
        near = np.minimum.reduceat(apart.min(2), group)
        whole = _whole_metres(near)
        tied = apart <= np.maximum(_chord2(whole + 0.5), near)[a[pairs] - begin][:, :, None]
        smallest = np.minimum.reduceat(np.where(tied, ids[b[pairs]][:, None, :], _NOBODY).min(2), group)
        known = np.isfinite(near)
        metres[tree[begin:end][known]] = whole[known]
        other[tree[begin:end][known]] = smallest[known]
        begin = end
    return metres, other
