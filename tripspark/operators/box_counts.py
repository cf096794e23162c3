"""Weekly trips of many boxes over the trips of one place, in NumPy.

A place is a group of trips, at most a few hundred thousand, and the boxes that
touch it.  Trips are first counted per week and route (the pair of narrow grid
cells that hold their ends), so a box meets each route once a week however many
trips it has.  A route counts as a whole if one of its cells lies inside the
box, and not at all if neither touches it.  Only where an edge of the box cuts
a cell are single trips tested.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]
ENDS = ("origin", "destination")
#: Cells within this of a box's edge (degrees, or tangents of latitudes) count as cut by it.
NEAR = 1e-9
#: Pairs of a box and a cell that are compared at a time.
AT_ONCE = 500_000


def _tangent(lat: np.ndarray) -> np.ndarray:
    return np.tan(np.radians(lat))


def _within(lon: np.ndarray, tangent: np.ndarray, box: np.ndarray) -> np.ndarray:
    """The exact test of points in a box with great-circle edges."""
    inside = (lon >= box[0]) & (lon <= box[2])
    at = np.flatnonzero(inside)
    k = np.cos(np.radians(lon[at] - (box[0] + box[2]) / 2)) / np.cos(np.radians((box[2] - box[0]) / 2))
    t = tangent[at]
    inside[at] = (k * _tangent(box[1]) <= t) & (t <= k * _tangent(box[3]))
    return inside


class _Cells:
    """The distinct narrow cells of one end of the trips; ``code`` names each trip's."""

    def __init__(self, lon: np.ndarray, lat: np.ndarray, side: float):
        packed = np.floor(lon / side) * 2.0 ** 26 + np.floor(lat / side)  # NaN where the end is missing
        cells, self.code = np.unique(packed, return_inverse=True)
        self.y = (cells + 2.0 ** 25) % 2.0 ** 26 - 2.0 ** 25
        self.x = (cells - self.y) / 2.0 ** 26
        self.west, self.east = self.x * side, (self.x + 1) * side
        self.low, self.high = (_tangent(np.clip(y * side, -90, 90)) for y in (self.y, self.y + 1))

    def places(self, boxes: np.ndarray) -> np.ndarray:
        """Per box and cell: 2 if the cell lies inside the box as a whole, 1 if it may
        touch it, else 0.  A box's edges have their extreme latitudes where the cell is
        nearest to and farthest from the box's middle longitude."""
        half = np.cos(np.radians((boxes[:, 2:3] - boxes[:, :1]) / 2))
        bottom, top = _tangent(boxes[:, 1:2]), _tangent(boxes[:, 3:4])
        # Most cells lie beyond the box's extreme longitudes and latitudes.
        box, cell = np.nonzero((self.east >= boxes[:, :1] - NEAR) & (self.west <= boxes[:, 2:3] + NEAR)
                               & (self.high >= np.minimum(bottom, bottom / half) - NEAR)
                               & (self.low <= np.maximum(top, top / half) + NEAR))
        min_lon, max_lon, half, bottom, top = (v[box] for v in (boxes[:, 0], boxes[:, 2], half[:, 0], bottom[:, 0], top[:, 0]))
        west, east, low, high = (v[cell] for v in (self.west, self.east, self.low, self.high))
        mid = (min_lon + max_lon) / 2
        k = lambda lon: np.cos(np.radians(lon - mid)) / half
        w, e = np.maximum(west, min_lon), np.minimum(east, max_lon)
        most, least = k(np.maximum(w, np.minimum(e, mid))), np.minimum(k(w), k(e))
        inside = ((west >= min_lon + NEAR) & (east <= max_lon - NEAR)
                  & (low >= np.maximum(most * bottom, least * bottom) + NEAR) & (high <= np.minimum(most * top, least * top) - NEAR))
        touches = ((high >= np.minimum(most * bottom, least * bottom) - NEAR)
                   & (low <= np.maximum(most * top, least * top) + NEAR))
        places = np.zeros((len(boxes), len(self.x)), np.int8)
        places[box, cell] = np.where(inside, 2, touches)
        return places


def weekly_counts(trips: pa.Table, boxes: pa.Table, side: float, parts: int) -> pa.Table:
    """``min_lon .. max_lat, week_start, trips`` for each box and week with trips.

    ``trips``: both ends' coordinates, ``week_start`` and ``by_origin``: whether the trip
    is here for its origin.  ``boxes``: bounds, and the wide cells ``x_lo .. y_hi`` that they
    cover, ``parts`` narrow cells of ``side`` degrees wide.  A trip that is here for its
    destination is left to its origin's place by boxes that cover that too."""
    empty = pa.table({**{c: pa.array([], "double") for c in BOUNDS}, "week_start": pa.array([], pa.timestamp("us")),
                      "trips": pa.array([], "int64")})
    if not trips.num_rows or not boxes.num_rows:
        return empty
    numbers = lambda table, names: [table.column(c).to_numpy().astype(float) for c in names]
    ends = [numbers(trips, (f"{end}_lon", f"{end}_lat")) for end in ENDS]
    # An end with one coordinate missing lies nowhere.
    ends = [(lon + 0 * lat, lat + 0 * lon) for lon, lat in ends]
    origins, destinations = cells = [_Cells(lon, lat, side) for lon, lat in ends]
    weeks, week = np.unique(trips.column("week_start").to_numpy(), return_inverse=True)
    by_origin = trips.column("by_origin").to_numpy().astype(np.int64)

    route = (by_origin * len(origins.x) + origins.code) * len(destinations.x) + destinations.code
    order = np.argsort(route, kind="stable")
    routes, first, size = np.unique(route[order], return_index=True, return_counts=True)
    here, start, end = np.unravel_index(routes, (2, len(origins.x), len(destinations.x)))
    points = [(lon[order], _tangent(lat[order])) for lon, lat in ends]
    sorted_week = week[order]
    # Counts per week and route, by week.
    counted, count = np.unique(sorted_week * len(routes) + np.repeat(np.arange(len(routes)), size), return_counts=True)
    counted_week, counted_route = np.divmod(counted, len(routes))
    week_starts = np.searchsorted(counted_week, np.arange(len(weeks)))

    bounds, cover = np.stack(numbers(boxes, BOUNDS), 1), np.stack(numbers(boxes, ("x_lo", "x_hi", "y_lo", "y_hi")), 1)
    wide_x, wide_y = np.floor(origins.x / parts), np.floor(origins.y / parts)
    found = []
    step = max(1, AT_ONCE // max(len(c.x) for c in cells))
    for at in range(0, len(bounds), step):
        in_origin, in_destination = (c.places(bounds[at:at + step]) for c in cells)
        x_lo, x_hi, y_lo, y_hi = (cover[at:at + step, i:i + 1] for i in range(4))
        met = (wide_x >= x_lo) & (wide_x <= x_hi) & (wide_y >= y_lo) & (wide_y <= y_hi)
        for i in range(len(in_origin)):
            from_origin, from_destination = in_origin[i][start], in_destination[i][end]
            place = np.maximum(from_origin, from_destination)
            place[(here == 0) & met[i][start]] = 0
            total = np.add.reduceat((place == 2)[counted_route] * count, week_starts)
            cut = np.flatnonzero(place == 1)
            if len(cut):
                rows = np.repeat(first[cut] - np.cumsum(size[cut]) + size[cut], size[cut]) + np.arange(size[cut].sum())
                hit = np.zeros(len(rows), bool)
                for places, (lon, tangent) in zip((from_origin, from_destination), points):
                    near = np.flatnonzero(np.repeat(places[cut] == 1, size[cut]) & ~hit)
                    hit[near] = _within(lon[rows[near]], tangent[rows[near]], bounds[at + i])
                total = total + np.bincount(sorted_week[rows[hit]], minlength=len(weeks))
            some = np.flatnonzero(total)
            found.append((np.full(len(some), at + i), some, total[some]))
    box, week, total = (np.concatenate(column) for column in zip(*found))
    return pa.table({**{c: bounds[box, i] for i, c in enumerate(BOUNDS)}, "week_start": pa.array(weeks[week], pa.timestamp("us")),
                     "trips": total.astype(np.int64)})
