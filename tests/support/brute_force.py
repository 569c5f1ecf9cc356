"""Brute-force reference implementations for testing the operators."""

import math


def great_circle_km(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(delta) / 2) ** 2
        for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * lon_term
    )
    return 2 * 6371 * math.asin(math.sqrt(min(1, max(0, haversine))))


def compute_trimmed_stats(values: list[int]) -> tuple:
    """Trim IQR outliers iteratively; return the input, inlier and pass counts, and the inliers' min, max and sum."""
    inliers, passes = sorted(values), 0
    while len(inliers) >= 10:
        q1, q3 = (
            inliers[math.ceil(len(inliers) / 4) - 1],
            inliers[math.ceil(3 * len(inliers) / 4) - 1],
        )
        within_bounds = [
            value
            for value in inliers
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        if within_bounds == inliers:
            break
        inliers, passes = within_bounds, passes + 1
    return len(values), len(inliers), passes, inliers[0], inliers[-1], sum(inliers)
