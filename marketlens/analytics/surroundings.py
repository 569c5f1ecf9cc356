"""The market around each city, from single sales and across commune borders.

A sale counts for every centre in reach, and these pairs far outnumber the sales. So it is the sales that are
shuffled, to the few large tiles they reach, where one task pairs them with the tile's centres and reduces them.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.functions.geo import HAS_POSITION, haversine_km
from marketlens.functions.sql import case, exprs, literal, struct
from marketlens.operators.cells import (
    CELL_COLUMNS,
    with_grid_cell,
    explode_to_cells_in_radius,
)
from marketlens.operators.frames import group_for_cogroup
from marketlens.operators.joins import lookup_join
from marketlens.operators.medians import lower_medians
from marketlens.operators.points import Points, pairs_within
from marketlens.storage.scratch import materialize

RADIUS_KM = 10.0
# The square metres at which a new surface band starts.
SURFACE_BOUNDS = (40, 80, 120)
SALE_COLUMNS = (
    "year",
    "type_local",
    "surface_reelle_bati",
    "prix_m2",
    "longitude",
    "latitude",
)
SEGMENT_KEY = ("year", "type_local", "surface_band")
KEYS = ("code_commune", *SEGMENT_KEY)
GROUP = (*CELL_COLUMNS, *SEGMENT_KEY)
STATS_SCHEMA = "nb_transactions bigint, prix_m2_median double, prix_m2_mean double"
# A tile is this many radii wide, and no narrower than at the default radius.
TILE_SIZE_IN_RADII = 6
# The most sales of one tile and segment that a task is given.
MAX_GROUP_SALES = 500_000


def surface_band(bounds: Sequence[float]) -> str:
    """A label such as '40-80'; the last band is open, as in '120+'."""
    edges = [0, *sorted(bounds)]
    bands = {
        f"surface_reelle_bati < {high}": literal(f"{low:g}-{high:g}")
        for low, high in pairwise(edges)
    }
    return case({**bands, "true": literal(f"{edges[-1]:g}+")})


def _sum_prices_by_city(city: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Each city's sum of ascending prices, added up as `lower_medians` does: each price times its count in turn."""
    starts = np.flatnonzero(
        (np.diff(city, prepend=-1) != 0) | (np.diff(prices, prepend=0) != 0)
    )
    return np.bincount(city[starts], prices[starts] * np.diff(starts, append=len(city)))


def _price_stats_by_tile(
    centres: DataFrame, sales: DataFrame, radius_km: float
) -> DataFrame:
    columns = StructType(
        [*centres.select(*KEYS).schema, *StructType.fromDDL(STATS_SCHEMA)]
    ).toNullable()
    schema = to_arrow_schema(columns)

    def figures(cities: pa.Table, sold: pa.Table) -> pa.Table:
        sold = sold.select(["prix_m2", "longitude", "latitude"]).sort_by("prix_m2")
        parts = [schema.empty_table()]
        for city, sale in pairs_within(Points.of(cities), Points.of(sold), radius_km):
            found, starts, counts = np.unique(
                city, return_index=True, return_counts=True
            )
            prices = sold["prix_m2"].to_numpy()[sale]
            measured = (
                counts,
                prices[starts + (counts - 1) // 2],
                _sum_prices_by_city(city, prices)[found] / counts,
            )
            parts.append(
                pa.table(
                    [*cities.select(KEYS).take(found).columns, *measured], schema=schema
                )
            )
        return pa.concat_tables(parts)

    by_group = group_for_cogroup(
        sales.select(*GROUP, "prix_m2", "longitude", "latitude"), GROUP
    )
    asking = group_for_cogroup(
        centres.select(*GROUP, "code_commune", "longitude", "latitude"), GROUP
    )
    return asking.cogroup(by_group).applyInArrow(figures, columns)


def _price_stats_for_skewed_tiles(
    centres: DataFrame, sales: DataFrame, radius_km: float
) -> DataFrame:
    """The same for sales that no single task can take: they stay where they are, and the centres come to them."""
    visiting = centres.selectExpr(
        "tile_segment", "code_commune", "longitude AS east", "latitude AS north"
    )
    distance = haversine_km("east", "north", "longitude", "latitude")
    near = lookup_join(sales, materialize(visiting), ["tile_segment"]).where(
        f"{distance} <= {literal(radius_km)}"
    )
    return lower_medians(
        near,
        KEYS,
        {"prix_m2_median": "prix_m2"},
        "nb_transactions",
        "prix_m2_mean",
        few_keys=True,
    )


def radius_prices(
    cities: DataFrame,
    sales: DataFrame,
    radius_km: float = RADIUS_KM,
    surface_bounds: Sequence[float] = SURFACE_BOUNDS,
) -> DataFrame:
    """Sales, median and mean price within a radius of each city's centre, by year, dwelling type and surface band.

    Centres that share a code are pooled. `sales` are read several times and should be stored or checkpointed.
    """
    if not radius_km > 0:
        raise ValueError("the radius must be positive")
    radius_km, side_km = float(radius_km), float(
        TILE_SIZE_IN_RADII * max(radius_km, RADIUS_KM)
    )
    # As a struct, a group also matches where a part of it is null.
    labelled = exprs(tile_segment=struct(*GROUP))
    placed_cities = with_grid_cell(
        cities.where(HAS_POSITION).select("code_commune", "longitude", "latitude"),
        side_km,
    )
    centres = materialize(
        placed_cities.withColumns(
            exprs(is_pooled="count(*) OVER (PARTITION BY code_commune) > 1")
        )
    )
    banded = sales.select(*SALE_COLUMNS).withColumns(
        exprs(surface_band=surface_band(surface_bounds))
    )
    placed = explode_to_cells_in_radius(
        banded.where(f"year IS NOT NULL AND {HAS_POSITION}"), side_km, radius_km
    )
    groups = materialize(placed.groupBy(*GROUP).count()).withColumns(labelled)
    placed = placed.withColumns(labelled)

    asking = groups.join(centres, list(CELL_COLUMNS))
    fits = f"count <= {MAX_GROUP_SALES}"
    crowded = groups.where(f"NOT {fits}").select("tile_segment")
    if crowded.isEmpty() and centres.where("is_pooled").isEmpty():
        return _price_stats_by_tile(asking, placed, radius_km)
    others = lookup_join(placed, crowded, ["tile_segment"], "left_anti")
    by_tile = _price_stats_by_tile(
        asking.where(f"{fits} AND NOT is_pooled"), others, radius_km
    )
    return by_tile.unionByName(
        _price_stats_for_skewed_tiles(
            asking.where(f"NOT {fits} OR is_pooled"), placed, radius_km
        )
    )
