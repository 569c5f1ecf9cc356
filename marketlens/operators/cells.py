"""A 3D grid of cubic cells that turns a geospatial radius search into an equi-join.

A chord is never longer than its great-circle arc, so the cells that intersect a ball contain every
point within its radius. Inputs need `longitude` and `latitude` columns; out-of-range values are allowed.
"""

from pyspark.sql import DataFrame

from marketlens.functions.geo import EARTH_RADIUS_KM, unit_vector
from marketlens.functions.sql import exprs, literal

CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")
# Prevents floating-point error from excluding a point exactly on the search boundary.
TOLERANCE_KM = 1e-6


def _cell(cell_size_km: float, offset_km: float = 0.0) -> list[str]:
    axes = unit_vector("longitude", "latitude").values()
    return [
        f"int(floor(({axis} * {EARTH_RADIUS_KM} + {literal(offset_km)}) / {literal(cell_size_km)}))"
        for axis in axes
    ]


def with_grid_cell(df: DataFrame, cell_size_km: float) -> DataFrame:
    return df.withColumns(exprs(**dict(zip(CELL_COLUMNS, _cell(cell_size_km)))))


def explode_to_cells_in_radius(
    df: DataFrame, cell_size_km: float, radius_km: float
) -> DataFrame:
    """Explode each row into one row per grid cell that may contain a point within `radius_km`."""
    padded_radius_km = radius_km + TOLERANCE_KM
    for name, low, high in zip(
        CELL_COLUMNS,
        _cell(cell_size_km, -padded_radius_km),
        _cell(cell_size_km, padded_radius_km),
    ):
        df = df.withColumns(exprs(**{name: f"sequence({low}, {high})"}))
    for name in CELL_COLUMNS:
        df = df.withColumns(exprs(**{name: f"explode_outer({name})"}))
    return df
