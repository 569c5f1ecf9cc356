"""Price comparisons by dwelling type, district and distance to a station."""

from pyspark.sql import DataFrame

from marketlens.functions.geo import HAS_POSITION
from marketlens.functions.rounding import gap_pct, rounded_ratio
from marketlens.functions.sql import case, exprs, literal, aliased_columns, only_if
from marketlens.gold.mobility import MAX_STATION_KM
from marketlens.operators.medians import lower_medians
from marketlens.operators.nearest import with_nearest_site

# Inclusive upper bound of each distance band, in kilometres.
DISTANCE_BANDS = {"0-2": 2, "2-5": 5, "5-10": 10, "10-150": MAX_STATION_KM}


def dwelling_type_shares(prices: DataFrame) -> DataFrame:
    """Return each dwelling type's share of city sales and its price as a percentage of the most expensive type's."""
    city_window = "OVER (PARTITION BY code_commune)"
    totals = exprs(
        city_sales=f"sum(nb_transactions) {city_window}",
        top_price=f"max(prix_m2_median) {city_window}",
    )
    return prices.withColumns(totals).selectExpr(
        "code_commune",
        "type_local",
        "nb_transactions",
        "prix_m2_median",
        f"int({rounded_ratio('nb_transactions * 100', 'city_sales')}) AS share_pct",
        "100 * prix_m2_median / top_price AS price_pct_of_max",
    )


def district_gaps(districts: DataFrame, cities: DataFrame) -> DataFrame:
    """Compare each district's yearly price and sales with its city's, and rank it by price within that city."""
    parent_cities = cities.select(
        "year",
        *aliased_columns(
            code_commune_parent="code_commune",
            city_prix_m2_median="prix_m2_median",
            city_sales="nb_transactions",
        ),
    )
    return districts.join(parent_cities, ["code_commune_parent", "year"]).selectExpr(
        "code_arrondissement",
        "year",
        "code_commune_parent",
        "prix_m2_median",
        "city_prix_m2_median",
        f"{gap_pct('prix_m2_median', 'city_prix_m2_median')} AS gap_pct",
        "100 * nb_transactions / city_sales AS sales_share_pct",
        "rank() OVER (PARTITION BY code_commune_parent, year ORDER BY prix_m2_median DESC) AS price_rank",
    )


def with_nearest_station(sales: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `code_uic` and `distance_km` of the station nearest to each sale, or nulls if none is in range."""
    enriched_sales = with_nearest_site(
        sales, stations.select("code_uic", "longitude", "latitude"), MAX_STATION_KM
    )
    return enriched_sales.select(
        *sales.columns, "nearest.site.code_uic", "nearest.distance_km"
    )


def price_by_station_distance(sales: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the median price per department, dwelling type and distance band, and its ratio to the all-band median."""
    band_expr = case(
        {f"distance_km <= {km}": literal(name) for name, km in DISTANCE_BANDS.items()},
        otherwise="'none'",
    )
    enriched_sales = with_nearest_station(sales.filter(HAS_POSITION), stations)
    banded_sales = enriched_sales.withColumns(
        exprs(distance_band=f"explode(array({band_expr}, 'all'))")
    )
    keys = ["code_departement", "type_local", "distance_band"]
    medians = lower_medians(
        banded_sales, keys, {"prix_m2_median": "prix_m2"}, "nb_transactions"
    )
    overall_median = only_if("distance_band = 'all'", "prix_m2_median")
    ratio = f"prix_m2_median / max({overall_median}) OVER (PARTITION BY code_departement, type_local)"
    price_ratios = medians.select(
        *keys, "nb_transactions", "prix_m2_median", *aliased_columns(price_ratio=ratio)
    )
    return price_ratios.filter("distance_band != 'all'")
