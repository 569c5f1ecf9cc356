"""Enriched city profiles and detail documents for cities and districts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.functions.sql import exprs, aliased_columns, struct
from marketlens.gold.demographics import AGE_BANDS_BY_GROUP
from marketlens.operators.joins import join_copartitioned
from marketlens.operators.ranking import first_per_key, latest_year_per_key

CITY_KEY = ["code_commune"]
PERIOD_COLUMNS = ("period_start", "period_end")
RAIL_COLUMNS = ("nb_gares", "distance_gare_km", "gare_proche_nom", "desserte_class")
AMENITY_COUNTS = ("nb_sante", "nb_commerces", "nb_enseignement", "nb_supermarche")
YEARLY_SERIES_FIELDS = (
    "year",
    "prix_m2_median",
    "prix_m2_mean",
    "surface_median",
    "nb_transactions",
)
MONTHLY_SERIES_FIELDS = ("year", "month", "prix_m2_median", "nb_transactions")


def get_latest_metrics(metrics: DataFrame, key: str = "code_commune") -> DataFrame:
    """Return the latest metrics for each city or district. The latest year can differ between keys."""
    return first_per_key(metrics.drop(*PERIOD_COLUMNS), [key], ["year DESC"])


def city_profiles(
    metrics: DataFrame, transport: DataFrame, services: DataFrame, ages: DataFrame
) -> DataFrame:
    """Enrich each city's latest market metrics with rail access, amenities and age structure, null where missing."""
    profiles = get_latest_metrics(metrics)
    for enrichment_df in (
        transport.selectExpr(*CITY_KEY, *RAIL_COLUMNS),
        services.selectExpr(
            *CITY_KEY,
            "niveau_equipement",
            "nb_total AS nb_total_equipements",
            *AMENITY_COUNTS,
        ),
        latest_year_per_key(ages, "code_commune").selectExpr(
            *CITY_KEY, *AGE_BANDS_BY_GROUP
        ),
    ):
        profiles = join_copartitioned(profiles, enrichment_df, CITY_KEY)
    return profiles


def collect_sorted_series(fields: Sequence[str], window: str = "") -> str:
    """Build SQL that collects `fields` into a sorted struct array, bounded in size by the number of periods."""
    return f"sort_array(collect_list({struct(*fields)}) {window})"


def city_details(
    metrics: DataFrame, trend: DataFrame, *enrichment_dfs: DataFrame
) -> DataFrame:
    """Build city profiles with sorted yearly and monthly arrays. `enrichment_dfs` are passed to `city_profiles`."""
    history = exprs(
        metrics_by_year=collect_sorted_series(
            YEARLY_SERIES_FIELDS, "OVER (PARTITION BY code_commune)"
        )
    )
    profiles = city_profiles(metrics.withColumns(history), *enrichment_dfs)
    monthly_series = trend.groupBy(*CITY_KEY).agg(
        *aliased_columns(trend=collect_sorted_series(MONTHLY_SERIES_FIELDS))
    )
    scalar_columns = (name for name in profiles.columns if name not in history)
    return join_copartitioned(
        profiles.selectExpr(*scalar_columns, *history), monthly_series, CITY_KEY
    )


def build_district_details(metrics: DataFrame) -> DataFrame:
    """Return each district's latest metrics with its price and affordability history as an array sorted by year."""
    metrics_struct = struct(
        *metrics.drop("code_arrondissement", *PERIOD_COLUMNS).columns
    )
    history = collect_sorted_series(
        (*YEARLY_SERIES_FIELDS, "affordability_years", "affordability_class")
    )
    districts = metrics.groupBy("code_arrondissement").agg(
        *aliased_columns(
            latest=f"max_by({metrics_struct}, year)", metrics_by_year=history
        )
    )
    return districts.select("code_arrondissement", "latest.*", "metrics_by_year")
