"""National and regional aggregates, computed as weighted means of city metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.functions.aggregates import (
    weighted_mode,
    weighted_mean,
    weighted_mean_ignore_nulls,
)
from marketlens.functions.ladders import AFFORDABILITY, EQUIPMENT, RAIL
from marketlens.functions.sql import literal, aliased_columns
from marketlens.gold.demographics import AGE_BANDS_BY_GROUP
from marketlens.operators.frames import union_with_label
from marketlens.serving.profiles import (
    AMENITY_COUNTS,
    MONTHLY_SERIES_FIELDS,
    YEARLY_SERIES_FIELDS,
    collect_sorted_series,
)
from marketlens.storage.scratch import materialize

COUNTRY_CODE = "FR"
COUNTRY_NAME = "France entière"
SALES, PEOPLE = "nb_transactions", "population"
MARKET_METRICS = ("prix_m2_median", "prix_m2_mean", "surface_median")


def build_national_summary(profiles: DataFrame) -> DataFrame:
    """Aggregate all cities into one row in the city profile format, using totals, weighted means and weighted modes."""
    return profiles.agg(
        *aliased_columns(
            code_commune=literal(COUNTRY_CODE),
            year="max(year)",
            population="sum(population)",
            insee_ref_year="max(insee_ref_year)",
            revenu_median=weighted_mean("revenu_median", PEOPLE, 0),
            revenu_ref_year="max(revenu_ref_year)",
            **{
                name: weighted_mean(name, PEOPLE, 1)
                for name in ("affordability_years", "m2_par_an")
            },
            affordability_class=weighted_mode(
                "affordability_class", AFFORDABILITY, SALES
            ),
            **{name: weighted_mean(name, SALES, 1) for name in MARKET_METRICS},
            **{name: f"sum({name})" for name in ("nb_transactions", "nb_gares")},
            desserte_class=weighted_mode("desserte_class", RAIL, SALES),
            niveau_equipement=weighted_mode("niveau_equipement", EQUIPMENT, SALES),
            **{
                name: f"sum({name})"
                for name in ("nb_total_equipements", *AMENITY_COUNTS)
            },
            **{name: weighted_mean(name, PEOPLE, 1) for name in AGE_BANDS_BY_GROUP},
        )
    )


def _aggregate_weighted_by_sales(
    df: DataFrame, keys: Sequence[str], metric_columns: Sequence[str]
) -> DataFrame:
    means = {name: weighted_mean(name, SALES, 1) for name in metric_columns}
    return df.groupBy(*keys).agg(
        *aliased_columns(**means, nb_transactions=f"sum({SALES})")
    )


def aggregate_by_year(metrics: DataFrame) -> DataFrame:
    """Aggregate prices and sales by year across all cities with sales in that year."""
    return _aggregate_weighted_by_sales(metrics, ["year"], MARKET_METRICS)


def aggregate_by_month(trend: DataFrame) -> DataFrame:
    """Aggregate price and sales by month across all cities with sales in that month."""
    return _aggregate_weighted_by_sales(trend, ["year", "month"], ["prix_m2_median"])


def aggregate_by_dwelling_type(prices: DataFrame) -> DataFrame:
    """Aggregate price, floor area and sales by dwelling type, in the same format as the city-level table."""
    by_type = _aggregate_weighted_by_sales(
        prices, ["type_local"], ["prix_m2_median", "surface_median"]
    )
    return by_type.select(*aliased_columns(code_commune=literal(COUNTRY_CODE)), "*")


def detail(profiles: DataFrame, metrics: DataFrame, trend: DataFrame) -> DataFrame:
    """Build the national document in the city detail format: name, summary, and yearly and monthly series."""
    summary = build_national_summary(profiles)
    return summary.select(
        "code_commune",
        *aliased_columns(nom_commune=literal(COUNTRY_NAME)),
        *summary.columns[1:],
        aggregate_by_year(metrics)
        .selectExpr(collect_sorted_series(YEARLY_SERIES_FIELDS))
        .scalar()
        .alias("metrics_by_year"),
        aggregate_by_month(trend)
        .selectExpr(collect_sorted_series(MONTHLY_SERIES_FIELDS))
        .scalar()
        .alias("trend"),
    )


def compute_regional_means(profiles: DataFrame) -> DataFrame:
    """Compute weighted means per region and nationwide, excluding null values and their weights."""
    population_weighted_columns = (
        "revenu_median",
        "affordability_years",
        "pct_moins25",
    )
    aggregations = aliased_columns(
        nb_cities="count(*)",
        nb_transactions=f"coalesce(sum({SALES}), 0)",
        prix_m2_median=weighted_mean_ignore_nulls("prix_m2_median", SALES),
        **{
            name: weighted_mean_ignore_nulls(name, PEOPLE)
            for name in population_weighted_columns
        },
    )
    cities = materialize(
        profiles.select(
            "region", SALES, PEOPLE, "prix_m2_median", *population_weighted_columns
        )
    )
    regions = cities.groupBy("region").agg(*aggregations)
    country = cities.agg(*aliased_columns(region="string(NULL)"), *aggregations)
    return union_with_label("scope", {"region": regions, "country": country})
