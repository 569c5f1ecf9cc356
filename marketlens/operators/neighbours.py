"""In-memory k-nearest-neighbour search over a lookback window, run within a single task."""

import numpy as np

from marketlens.functions.geo import EARTH_RADIUS_KM
from marketlens.operators.points import PAIRS_PER_BATCH, PREFILTER_MARGIN, Points

# Above this many candidates per requested neighbour, search half the radius first.
MAX_CANDIDATES = 24
# Exceeds the number of one-metre cells across the Earth's diameter.
GRID_ROW_STRIDE = 2**24
# The cell width equals the search diameter, so the search circle fits in a 2x2 block of cells.
NEIGHBOUR_CELL_OFFSETS = np.array([0, 1, GRID_ROW_STRIDE, GRID_ROW_STRIDE + 1])


def _project_to_tangent_plane(
    points: Points, longitude: float, latitude: float
) -> np.ndarray:
    """Project points to east/north metres on the tangent plane at the given origin. Never increases distances."""
    axes = Points(
        np.array([longitude + 90, longitude]), np.array([0, latitude + 90])
    ).unit_vectors()
    return axes @ points.unit_vectors().T * (EARTH_RADIUS_KM * 1000)


def _cell_ids(xy: np.ndarray, cell_size: float) -> np.ndarray:
    east, north = np.floor(xy / cell_size).astype(np.int64)
    return east * GRID_ROW_STRIDE + north


def find_nearest_earlier(
    queries: Points,
    query_days: np.ndarray,
    candidates: Points,
    candidate_days: np.ndarray,
    k: int,
    max_metres: int,
    max_days: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances (in whole metres) of each query's `k` nearest candidates, padded with -1.

    Candidates must be within `max_metres` and 1 to `max_days` days earlier. They are ranked by distance, then index.
    """
    indices, distances = np.full((2, len(query_days), k), -1, np.int32)
    query_xy, candidate_xy = (
        _project_to_tangent_plane(points, queries.longitude[0], queries.latitude[0])
        for points in (queries, candidates)
    )
    unique_days, candidate_day_idx = np.unique(candidate_days, return_inverse=True)
    day_bounds = np.searchsorted(unique_days, [query_days - max_days, query_days])

    def update_top_k(
        query_idx: np.ndarray, candidate_idx: np.ndarray, radius: int
    ) -> None:
        distance_m = np.floor(
            queries.take(query_idx).km_to(candidates.take(candidate_idx)) * 1000 + 0.5
        ).astype(np.int64)
        order = np.lexsort(
            (distance_m * len(candidate_days) + candidate_idx, query_idx)
        )
        query_idx, candidate_idx, distance_m = (
            array[order[distance_m[order] <= radius]]
            for array in (query_idx, candidate_idx, distance_m)
        )
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        in_top_k = rank < k
        (
            indices[query_idx[in_top_k], rank[in_top_k]],
            distances[query_idx[in_top_k], rank[in_top_k]],
        ) = (candidate_idx[in_top_k], distance_m[in_top_k])

    def search_within_radius(pending: np.ndarray, radius: int) -> None:
        padded_radius = (radius + 0.5) * PREFILTER_MARGIN
        key_order = np.argsort(
            keys := _cell_ids(candidate_xy, 2 * padded_radius) * len(unique_days)
            + candidate_day_idx
        )
        search_cells = (
            _cell_ids(query_xy[:, pending] - padded_radius, 2 * padded_radius)[:, None]
            + NEIGHBOUR_CELL_OFFSETS
        )
        starts, ends = np.searchsorted(
            keys[key_order],
            search_cells * len(unique_days) + day_bounds[:, pending, None],
        )
        candidate_counts = (ends - starts).sum(axis=1)
        if radius and (is_dense := candidate_counts > MAX_CANDIDATES * k).any():
            search_within_radius(pending[is_dense], radius // 2)
        incomplete = np.flatnonzero(indices[pending, -1] < 0)
        for batch in np.split(
            incomplete,
            np.flatnonzero(
                np.diff(np.cumsum(candidate_counts[incomplete]) // PAIRS_PER_BATCH)
            )
            + 1,
        ):
            query_idx = np.repeat(pending[batch], candidate_counts[batch])
            cell_counts = (ends[batch] - starts[batch]).ravel()
            candidate_idx = key_order[
                np.repeat(ends[batch].ravel() - np.cumsum(cell_counts), cell_counts)
                + np.arange(len(query_idx))
            ]
            in_radius = (
                np.square(
                    query_xy.take(query_idx, axis=1)
                    - candidate_xy.take(candidate_idx, axis=1)
                ).sum(axis=0)
                <= padded_radius**2
            )
            update_top_k(query_idx[in_radius], candidate_idx[in_radius], radius)

    search_within_radius(np.arange(len(query_days)), max_metres)
    return indices, distances
