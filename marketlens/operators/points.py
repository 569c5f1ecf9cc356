"""In-memory distance calculations within a single task, using the same formulas as `functions.geo`."""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from marketlens.functions.geo import EARTH_RADIUS_KM

# Approximate number of point pairs that a task processes per batch.
PAIRS_PER_BATCH = 2**18
# Prevents floating-point error in the prefilter from excluding a point exactly on the search boundary.
PREFILTER_MARGIN = 1.001


class Points(NamedTuple):
    longitude: np.ndarray
    latitude: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        return cls(*(table[name].to_numpy() for name in cls._fields))

    def take(self, indices: np.ndarray) -> Self:
        return Points(self.longitude[indices], self.latitude[indices])

    def unit_vectors(self) -> np.ndarray:
        lon = np.radians(self.longitude)
        lat = np.radians(self.latitude)
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    def km_to(self, other: Self) -> np.ndarray:
        """Return the element-wise haversine distance to `other` in kilometres."""
        lat_term = np.sin(np.radians(other.latitude - self.latitude) / 2) ** 2
        lon_term = np.sin(np.radians(other.longitude - self.longitude) / 2) ** 2
        half_chord_squared = (
            lat_term
            + np.cos(np.radians(self.latitude))
            * np.cos(np.radians(other.latitude))
            * lon_term
        )
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(half_chord_squared.clip(0, 1)))


def pairs_within(
    centres: Points, points: Points, radius_km: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted (centre, point) indices of all pairs within `radius_km`, one batch of centres at a time."""
    min_cosine = (
        math.cos(min(radius_km * PREFILTER_MARGIN / EARTH_RADIUS_KM, math.pi)) - 1e-12
    )
    centre_vectors = centres.unit_vectors()
    point_vectors = points.unit_vectors()
    batch_size = math.ceil(PAIRS_PER_BATCH / max(len(point_vectors), 1))
    for start in range(0, len(centre_vectors), batch_size):
        centre_idx, point_idx = np.nonzero(
            centre_vectors[start : start + batch_size] @ point_vectors.T >= min_cosine
        )
        centre_idx = centre_idx + start
        in_radius = centres.take(centre_idx).km_to(points.take(point_idx)) <= radius_km
        yield centre_idx[in_radius], point_idx[in_radius]
