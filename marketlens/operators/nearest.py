"""Exact nearest-site search on the sphere, implemented as an equi-join.

Sites are indexed on a latitude/longitude grid: each cell lists the few candidates that can be nearest
to some point in it. A point is then compared only with the candidates of its own cell. The index
depends only on the sites, so the points are read once and never replicated.
"""

import math

from pyspark.sql import DataFrame

from marketlens.functions.geo import (
    EARTH_RADIUS_KM,
    HAS_POSITION,
    haversine_km,
    unit_vector,
)
from marketlens.functions.sql import exprs, literal, aliased_columns, only_if, struct
from marketlens.operators.joins import lookup_join
from marketlens.storage.scratch import materialize

POSITION_COLUMNS = ("longitude", "latitude")
# Cells start one degree wide, and each refinement divides their width by this factor.
CELL_SPLIT_FACTOR = 3
# In radians (about six metres). Prevents floating-point error from pruning a valid candidate.
ANGLE_TOLERANCE = 1e-6
# Cosine similarities closer than this count as a near tie. Well above floating-point error.
TIE_TOLERANCE = 1e-12
# Normalise any coordinates to a latitude in [-90, 90]. Crossing a pole wraps to the opposite meridian.
NORMALISED_LONGITUDE = (
    "pmod(longitude + if(pmod(latitude + 90, 360) > 180, 180, 0), 360)"
)
NORMALISED_LATITUDE = "(90 - abs(pmod(latitude + 90, 360) - 180))"


def with_nearest_site(
    points: DataFrame, sites: DataFrame, max_km: float, crowded: bool = True
) -> DataFrame:
    """Add a `nearest` struct column with `distance_km` and `site`, the nearest site's non-coordinate columns.

    It is null for a point with no coordinates or no site within `max_km`. Distance ties are broken by
    the smallest `site` struct. Set `crowded` when the points may be heavily skewed across cells, to use
    a finer grid and a skew-resistant join.
    """
    max_angle = max_km / EARTH_RADIUS_KM + ANGLE_TOLERANCE
    cells_per_degree = 1
    index = _prune_candidate_sites(
        _sites_by_degree_cell(sites, max_angle), cells_per_degree, max_angle
    )
    for _ in range(2 if crowded else 1):
        cells_per_degree *= CELL_SPLIT_FACTOR
        index = _prune_candidate_sites(
            _subdivide_cells(index, CELL_SPLIT_FACTOR), cells_per_degree, max_angle
        )
    index = index.select(
        *aliased_columns(
            _cell=_cell_id("north", "east", cells_per_degree), _sites="sites"
        )
    )

    cell_id = _cell_id(
        _latitude_index(NORMALISED_LATITUDE, cells_per_degree),
        _longitude_index(NORMALISED_LONGITUDE, cells_per_degree),
        cells_per_degree,
    )
    indexed_points = points.withColumns(
        exprs(
            _cell=only_if(HAS_POSITION, cell_id),
            _point=struct(**unit_vector(*POSITION_COLUMNS)),
        )
    )
    if crowded:
        joined = lookup_join(indexed_points, materialize(index), ["_cell"], "left")
    else:
        joined = indexed_points.join(index, "_cell", "left")
    nearest_in_range = only_if(f"nearest.distance_km <= {literal(max_km)}", "nearest")
    return _with_nearest_candidate(joined).select(
        *points.columns, *aliased_columns(nearest=nearest_in_range)
    )


def _with_nearest_candidate(df: DataFrame) -> DataFrame:
    """Pick the nearest site by cosine similarity to avoid trigonometry. On a near tie, compare all by haversine."""

    def build_distance_struct(candidate: str) -> str:
        distance = haversine_km(
            *POSITION_COLUMNS, f"{candidate}.longitude", f"{candidate}.latitude"
        )
        return struct(distance_km=distance, site=f"{candidate}.site")

    best_candidate = (
        "get(_sites, int(array_position(_closeness, array_max(_closeness))) - 1).place"
    )
    similarity_gap = "array_max(_closeness) - get(sort_array(_closeness, false), 1)"
    nearest_by_haversine = (
        f"array_min(transform(_sites, s -> {build_distance_struct('s.place')}))"
    )
    return (
        df.withColumns(
            exprs(
                _closeness=f"transform(_sites, s -> {_cosine_similarity('_point', 's')})"
            )
        )
        .withColumns(exprs(_leader=best_candidate, _lead=similarity_gap))
        .withColumns(
            exprs(
                nearest=f"if(_lead < {literal(TIE_TOLERANCE)}, {nearest_by_haversine}, {build_distance_struct('_leader')})"
            )
        )
    )


def _latitude_index(latitude: str, cells_per_degree: int) -> str:
    return f"greatest(0, least(floor(({latitude} + 90) * {cells_per_degree}), {180 * cells_per_degree - 1}))"


def _longitude_index(longitude: str, cells_per_degree: int) -> str:
    return f"pmod(floor({longitude} * {cells_per_degree}), {360 * cells_per_degree})"


def _cell_id(lat_index: str, lon_index: str, cells_per_degree: int) -> str:
    return f"{lat_index} * {360 * cells_per_degree} + {lon_index}"


def _cosine_similarity(a: str, b: str) -> str:
    """Return SQL for the cosine of the angle between two unit vectors."""
    return f"({a}.x * {b}.x + {a}.y * {b}.y + {a}.z * {b}.z)"


def _sites_by_degree_cell(sites: DataFrame, max_angle: float) -> DataFrame:
    """Collect the sites that may lie within `max_angle` radians of each one-degree cell, deduplicated by coordinates.

    The size of each list depends on the local site density, not on the number of points.
    """
    site_attributes = struct(
        *(name for name in sites.columns if name not in POSITION_COLUMNS)
    )
    unique_sites = (
        sites.filter(HAS_POSITION)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            *aliased_columns(
                site=f"min({site_attributes})",
                lon=NORMALISED_LONGITUDE,
                lat=NORMALISED_LATITUDE,
            )
        )
    )
    lat_delta = literal(math.degrees(max_angle))
    lon_delta = f"if(abs(lat) + {lat_delta} < 90, degrees(asin({literal(math.sin(max_angle))} / cos(radians(lat)))), 180)"
    lon_indices = f"transform(sequence(floor(lon - {lon_delta}), floor(lon + {lon_delta})), m -> pmod(m, 360))"
    return (
        unique_sites.withColumns(
            exprs(
                entry=struct(
                    **unit_vector("lon", "lat"), place=struct(*POSITION_COLUMNS, "site")
                )
            )
        )
        .withColumns(exprs(east=f"explode(array_distinct({lon_indices}))"))
        .withColumns(
            exprs(
                north=f"explode(sequence({_latitude_index(f'lat - {lat_delta}', 1)}, {_latitude_index(f'lat + {lat_delta}', 1)}))"
            )
        )
        .groupBy("north", "east")
        .agg(*aliased_columns(sites="collect_list(entry)"))
    )


def _subdivide_cells(cells: DataFrame, factor: int) -> DataFrame:
    subcells = cells.selectExpr(
        "*", f"explode(sequence(0, {factor * factor - 1})) AS piece"
    )
    return subcells.selectExpr(
        f"north * {factor} + piece div {factor} AS north",
        f"east * {factor} + piece % {factor} AS east",
        "sites",
    )


def _prune_candidate_sites(
    cells: DataFrame, cells_per_degree: int, max_angle: float
) -> DataFrame:
    """Drop sites that are out of range of a cell, or farther than its reference site from every point in it.

    The reference site f (`favourite`) is the one nearest to the cell centre c. Within `radius` of c, the gap in
    cosine similarity between f and a site s differs from the gap at c by at most radius * |f - s|.
    """
    half_width = literal(0.5 / cells_per_degree)
    tolerance = literal(ANGLE_TOLERANCE)
    centre_lon = f"east / {cells_per_degree} + {half_width}"
    centre_lat = f"north / {cells_per_degree} + {half_width} - 90"
    radius = f"hypot(1, cos(radians(abs({centre_lat}) - {half_width}))) * radians({half_width}) + {tolerance}"
    similarity = _cosine_similarity("centre", "s")
    reference_site = f"array_max(transform(sites, s -> {struct(closeness=similarity, x='s.x', y='s.y', z='s.z')}))"
    chord_length = (
        f"sqrt(abs(2 - 2 * {_cosine_similarity('favourite', 's')})) + {tolerance}"
    )
    is_candidate = f"{similarity} >= greatest(within_reach, favourite.closeness - radius * ({chord_length}))"
    return (
        cells.withColumns(
            exprs(centre=struct(**unit_vector(centre_lon, centre_lat)), radius=radius)
        )
        .withColumns(
            exprs(
                favourite=reference_site,
                within_reach=f"cos(radius + {literal(max_angle)})",
            )
        )
        # Pass these columns through a generator so they are evaluated once per cell, not once per site.
        .selectExpr(
            "north",
            "east",
            "sites",
            "inline(array(struct(centre, radius, favourite, within_reach)))",
        )
        .selectExpr("north", "east", f"filter(sites, s -> {is_candidate}) AS sites")
    )
