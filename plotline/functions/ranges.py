"""Many places against many points, within one task.

Sums in range: the points are laid out in rows from west to east, with running sums. In each row, a
place's range is one stretch. Its inner part is a difference of two running sums, and only the
points at its two ends are compared with the place one by one.

Nearest points: the bounds of a group of places rule out points that are further from all of them than
another point. What is left goes to the two halves of the group, until few distances remain.

So the work for a place grows far more slowly than the number of points around it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from plotline.functions.geo import KM_PER_DEGREE

# Slack in km and degrees, so that rounding never settles a point wrongly.
_SLACK = 1e-6
# Places that meet a row at once, and the fewest points of a row.
_GROUP, _SHORTEST_ROW = 4096, 64
# Groups with so few places or distances to take are not halved any more.
_FEW_PLACES, _FEW_DISTANCES = 2, 1 << 14


def _gaps(places: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest difference between a coordinate of any place and that of each point."""
    low, high = places.min(), places.max()
    return np.maximum(np.maximum(low - points, points - high), 0), np.maximum(high - points, points - low)


def _distances(lat: np.ndarray, lon: np.ndarray, cosine: np.ndarray | float) -> np.ndarray:
    dy, dx = lat * KM_PER_DEGREE, lon * KM_PER_DEGREE * cosine
    return np.sqrt(dy * dy + dx * dx)


def _halves(places: np.ndarray) -> Iterator[np.ndarray]:
    """The places on either side of the middle, across their longer extent."""
    lat, lon, cosine = places[:3]
    longer = lat if np.ptp(lat) > np.ptp(lon) * abs(cosine[0]) else lon
    middle = len(longer) // 2
    order = np.argpartition(longer, middle)
    yield places[:, order[:middle]]
    yield places[:, order[middle:]]


def _places(lat: np.ndarray, lon: np.ndarray, cosine: np.ndarray) -> np.ndarray:
    return np.stack([lat, lon, np.abs(cosine), np.arange(len(lat), dtype=float)])


def _is_small(places: np.ndarray, points: np.ndarray) -> bool:
    return places.shape[1] <= _FEW_PLACES or places.shape[1] * points.shape[1] <= _FEW_DISTANCES


def sums_in_range(
    lat: np.ndarray, lon: np.ndarray, cosine: np.ndarray, points: np.ndarray, km: float, box: tuple[float, float], exact: bool
) -> np.ndarray:
    """For each place, the sum of the weights of the points within km and strictly inside the box.

    points has the rows latitude, longitude and weight. With `exact` all coordinates have at most seven
    decimals, and the box is tested on whole numbers of 1e-7 degree.
    """
    sums = np.zeros(len(lat), np.int64)
    places, order = _places(lat, lon, cosine), np.argsort(lat)
    groups = [places[:, order[i : i + _GROUP]] for i in range(0, len(order), _GROUP)]
    points = points[:, np.argsort(points[0])]
    length = max(_SHORTEST_ROW, math.isqrt(points.shape[1]))
    for start in range(0, points.shape[1], length):
        row = points[:, start : start + length]
        south, north = row[0][[0, -1]]
        row = row[:, np.argsort(row[1])]
        running = np.concatenate([[0], np.cumsum(row[2].astype(np.int64))])
        for group in groups:
            reach = min(km / KM_PER_DEGREE, box[0]) + _SLACK
            near = group[:, slice(*np.searchsorted(group[0], [south - reach, north + reach]))]
            if near.shape[1]:
                sums[near[3].astype(np.int64)] += _sums_in_row(near, row, running, (south, north), km, box, exact)
    return sums


def _sums_in_row(places, row, running, edges, km, box, exact) -> np.ndarray:
    lat, lon, cosine, _ = places
    least = np.maximum(np.maximum(edges[0] - lat, lat - edges[1]), 0)
    most = np.maximum(edges[1] - lat, lat - edges[0])

    def width(difference: np.ndarray, slack: float) -> np.ndarray:
        """Half the stretch, in degrees, that lies in range at this difference of latitude; negative if none does."""
        square = (km + slack) ** 2 - (difference * KM_PER_DEGREE) ** 2
        across = np.sqrt(np.maximum(square, 0)) / (KM_PER_DEGREE * np.maximum(cosine, 1e-12))
        return np.where((square >= 0) & (difference < box[0] + slack), np.minimum(across, box[1]) + slack, -1)

    outer, inner = width(least, _SLACK), width(most, -_SLACK)
    first, last = np.searchsorted(row[1], lon - outer), np.searchsorted(row[1], lon + outer, "right")
    last = np.maximum(first, last)
    begin, end = np.searchsorted(row[1], lon - inner), np.searchsorted(row[1], lon + inner, "right")
    whole = (inner > 0) & (begin < end)
    begin, end = np.where(whole, begin, last), np.where(whole, end, last)
    sums = running[end] - running[begin]

    # The points of both ends, each beside its place.
    starts, counts = np.concatenate([first, end]), np.concatenate([begin - first, last - end])
    at = np.repeat(np.tile(np.arange(len(lat)), 2), counts)
    point = np.arange(len(at)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    y, x, weight = row[:, point]
    hit = _distances(y - lat[at], x - lon[at], cosine[at]) <= km
    for there, here, side in ((y, lat[at], box[0]), (x, lon[at], box[1])):
        if exact:
            there, here, side = (np.rint(v * 1e7) for v in (there, here, side))
        hit &= np.abs(there - here) < side
    return sums + np.bincount(at[hit], weight[hit], len(lat)).astype(np.int64)


def nearest_points(
    lat: np.ndarray, lon: np.ndarray, cosine: np.ndarray, points: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the id of the nearest point, the lowest of equally near ones, and its distance in km.

    points has the rows latitude and longitude, and there is at least one.
    """
    found, km = np.zeros(len(lat), ids.dtype), np.zeros(len(lat))
    work = [(_places(lat, lon, cosine), points, ids)]
    while work:
        places, points, ids = work.pop()
        if not _is_small(places, points):
            (near_lat, far_lat), (near_lon, far_lon) = _gaps(places[0], points[0]), _gaps(places[1], points[1])
            reach = _distances(far_lat, far_lon, places[2].max()).min() + _SLACK
            near = _distances(near_lat, near_lon, places[2].min()) <= reach
            points, ids = points[:, near], ids[near]
        if not _is_small(places, points):
            work += [(half, points, ids) for half in _halves(places)]
            continue
        at = places[3].astype(np.int64)
        distance = _distances(*(points[i] - places[i][:, None] for i in (0, 1)), places[2][:, None])
        km[at] = least = distance.min(axis=1)
        found[at] = np.where(distance == least[:, None], ids, np.iinfo(ids.dtype).max).min(axis=1)
    return found, km
