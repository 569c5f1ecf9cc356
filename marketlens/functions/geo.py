"""Geospatial SQL expressions for longitude and latitude in degrees."""

from marketlens.functions.rounding import clamp
from marketlens.functions.sql import only_if

EARTH_RADIUS_KM = 6371
# Web Mercator: the tile size in pixels, and the latitude limit that makes the map square.
TILE_PIXELS = 256
MERCATOR_MAX_LATITUDE = 85.0511287798

HAS_POSITION = "(longitude IS NOT NULL AND latitude IS NOT NULL)"
# (west, east, south, north) bounds for mainland France with Corsica, the Antilles, Guiana, Réunion and Mayotte.
TERRITORY_BOUNDING_BOXES = (
    (-6, 10, 41, 52),
    (-64, -60, 14, 19),
    (-55, -51, 2, 6),
    (55, 56, -22, -20),
    (44, 46, -14, -12),
)
_IN_BOX = "longitude BETWEEN {} AND {} AND latitude BETWEEN {} AND {}"
IN_FRANCE = f"({' OR '.join(_IN_BOX.format(*box) for box in TERRITORY_BOUNDING_BOXES)})"


def haversine_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return the great-circle distance between two points in km, or null if any coordinate is null."""
    lat_term = f"pow(sin(radians({lat_b} - ({lat_a})) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - ({lon_a})) / 2), 2)"
    half_chord_squared = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    distance = f"{2 * EARTH_RADIUS_KM} * asin(sqrt({clamp(half_chord_squared, 0, 1)}))"
    return only_if(
        " AND ".join(f"{coord} IS NOT NULL" for coord in (lon_a, lat_a, lon_b, lat_b)),
        distance,
    )


def unit_vector(longitude: str, latitude: str) -> dict[str, str]:
    """Convert a point to x, y, z on the unit sphere, avoiding discontinuities at the poles and antimeridian."""
    lon_rad = f"radians({longitude})"
    lat_rad = f"radians({latitude})"
    return {
        "x": f"cos({lat_rad}) * cos({lon_rad})",
        "y": f"cos({lat_rad}) * sin({lon_rad})",
        "z": f"sin({lat_rad})",
    }


def mercator_pixel(longitude: str, latitude: str, zoom: str) -> tuple[str, str]:
    """Return a point's Web Mercator pixel coordinates (x, y) at a zoom level, with the origin at the top left."""
    map_size = f"{TILE_PIXELS} * pow(2, {zoom})"
    lat_rad = (
        f"radians({clamp(latitude, -MERCATOR_MAX_LATITUDE, MERCATOR_MAX_LATITUDE)})"
    )
    return (
        f"({map_size} * ({longitude} + 180) / 360)",
        f"({map_size} * (0.5 - ln(tan(pi() / 4 + {lat_rad} / 2)) / (2 * pi())))",
    )
