"""City-level map layers and chart series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from marketlens.analytics.scoring import SUB_SCORES
from marketlens.functions.geo import HAS_POSITION, mercator_pixel
from marketlens.functions.ladders import band_floor
from marketlens.functions.rounding import as_decimal, round_half_up
from marketlens.functions.sql import call, literal, aliased_columns, only_if, struct
from marketlens.gold.demographics import AGE_BANDS_BY_GROUP
from marketlens.operators.frames import union_with_label
from marketlens.serving.profiles import AMENITY_COUNTS
from marketlens.storage.scratch import materialize

# Grid cell size and cluster marker radius, in pixels. The radius grows with the city count.
CELL_PIXELS = 64
BUBBLE_RADIUS = 14
RADIUS_PER_DOUBLING = 3
MAX_EXTRA_RADIUS = 20
# Bounding box of mainland France and Corsica.
ON_MAINLAND = (
    "(latitude >= 41 AND latitude <= 51.5 AND longitude >= -5.5 AND longitude <= 9.8)"
)
# Lower bounds of the legend bands.
SCORE_BANDS = (25, 40, 55, 75)
PRICE_BANDS = (3000, 4500, 6500, 9000)
MARKER_BANDS = (4000, 6000)
ACTIVE_BANDS = (75, 80, 85)


def cluster_cities_by_grid(
    cities: DataFrame, zooms: Sequence[int], selected: str | None = None
) -> DataFrame:
    """Cluster cities by pixel grid cell at each zoom level. The `selected` city gets its own marker."""
    x, y = mercator_pixel("longitude", "latitude", "zoom")
    radius = f"{BUBBLE_RADIUS} + least({MAX_EXTRA_RADIUS}, {RADIUS_PER_DOUBLING} * log2(count(*)))"
    return (
        cities.filter(HAS_POSITION)
        .withColumns(
            {
                "zoom": explode(lit(list(zooms))),
                "selected": col("code_commune").eqNullSafe(selected),
            }
        )
        .groupBy(
            "zoom",
            *aliased_columns(
                cell_x=f"floor({x} / {CELL_PIXELS})",
                cell_y=f"floor({y} / {CELL_PIXELS})",
            ),
            "selected",
        )
        .agg(
            *aliased_columns(
                nb_cities="count(*)",
                longitude="avg(longitude)",
                latitude="avg(latitude)",
                code_commune=only_if("count(*) = 1", "min(code_commune)"),
                radius=only_if("count(*) > 1", radius),
            )
        )
    )


def _bounding_box_expr(condition: str, is_mainland: str) -> str:
    bounds = {
        f"{agg_func}_{axis}": f"{agg_func}({only_if(condition, axis)})"
        for axis in ("latitude", "longitude")
        for agg_func in ("min", "max")
    }
    return struct(mainland=is_mainland, nb_points=f"count_if({condition})", **bounds)


def compute_bounding_boxes(cities: DataFrame) -> DataFrame:
    """Compute bounding boxes per department and nationwide, using only mainland cities where there are any."""
    bbox = f"if(bool_or({ON_MAINLAND}), {_bounding_box_expr(ON_MAINLAND, 'true')}, {_bounding_box_expr(HAS_POSITION, 'false')})"
    points = materialize(cities.select("code_departement", "longitude", "latitude"))
    departments = (
        points.filter("code_departement IS NOT NULL")
        .groupBy("code_departement")
        .agg(*aliased_columns(frame=bbox))
    )
    country = points.agg(*aliased_columns(code_departement="string(NULL)", frame=bbox))
    scopes = union_with_label("scope", {"department": departments, "country": country})
    return scopes.select("scope", "code_departement", "frame.*")


def assign_legend_bands(scored_cities: DataFrame) -> DataFrame:
    """Assign each city a legend band per map layer, identified by the band's lower bound."""
    return scored_cities.select(
        "code_commune",
        *aliased_columns(
            score_band=band_floor("score", SCORE_BANDS),
            price_band=band_floor("prix_m2_median", PRICE_BANDS),
            marker_band=band_floor("prix_m2_median", MARKER_BANDS),
            active_band=band_floor(
                f"{as_decimal('pct_moins25')} + {as_decimal('pct_25_64')}", ACTIVE_BANDS
            ),
        ),
    )


def build_chart_indicators(scored_cities: DataFrame) -> DataFrame:
    """Unpivot age shares, amenity counts and sub-scores (0-100) into one row per city and indicator."""
    charts = {
        "ages": {name: only_if(f"{name} > 0", name) for name in AGE_BANDS_BY_GROUP},
        "amenities": {name: f"coalesce({name}, 0)" for name in AMENITY_COUNTS},
        "radar": {
            name: round_half_up(f"coalesce({name}, 0) * 100") for name in SUB_SCORES
        },
    }
    points = (
        struct(
            indicator=literal(name),
            chart=literal(chart),
            indicator_value=f"double({value})",
        )
        for chart, indicators in charts.items()
        for name, value in indicators.items()
    )
    return scored_cities.selectExpr(
        "code_commune", f"inline({call('array', points)})"
    ).filter("indicator_value IS NOT NULL")
