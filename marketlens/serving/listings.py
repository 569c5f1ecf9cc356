"""Filtered, sorted and paginated listings. Filters set to None are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    asc,
    col,
    collect_list,
    desc,
    lit,
    lower,
    substring,
)

from marketlens.functions.geo import HAS_POSITION
from marketlens.functions.sql import call, literal, aliased_columns
from marketlens.operators.joins import join_copartitioned
from marketlens.operators.paging import FIRST_PAGE, Page, paginate, sort_key
from marketlens.operators.ranking import top_per_key
from marketlens.storage.scratch import materialize

# Sortable columns for each listing. The first is the fallback for an unsupported sort column.
CITY_SORTS = (
    "prix_m2_median",
    "nb_transactions",
    "population",
    "nom_commune",
    "affordability_years",
    "revenu_median",
    "distance_gare_km",
    "pct_moins25",
)
DISTRICT_SORTS = (
    "code_arrondissement",
    "prix_m2_median",
    "nb_transactions",
    "population",
    "nom_arrondissement",
    "affordability_years",
    "revenu_median",
)


def _apply_filters(df: DataFrame, **filters: str | None) -> DataFrame:
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == value)
    return df


def _build_sort_order(
    sortable: Sequence[str], column: str | None, direction: str, tiebreaker: str
) -> list[Column]:
    return [
        sort_key(column if column in sortable else sortable[0], direction),
        asc(tiebreaker),
    ]


def list_cities(
    profiles: DataFrame,
    department: str | None = None,
    name: str | None = None,
    sort: str | None = None,
    direction: str = "desc",
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of cities. `name` is matched as a case-insensitive substring of the city name."""
    cities = _apply_filters(profiles, code_departement=department)
    if name is not None:
        cities = cities.filter(lower("nom_commune").contains(lower(lit(name))))
    return paginate(
        cities, _build_sort_order(CITY_SORTS, sort, direction, "code_commune"), page
    )


def list_districts(
    districts: DataFrame,
    department: str | None = None,
    city: str | None = None,
    sort: str | None = None,
    direction: str = "asc",
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of districts. The input must have one row per district."""
    filtered = _apply_filters(
        districts, code_departement=department, code_commune_parent=city
    )
    return paginate(
        filtered,
        _build_sort_order(DISTRICT_SORTS, sort, direction, "code_arrondissement"),
        page,
    )


def list_stations(
    stations: DataFrame,
    department: str | None = None,
    city: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of stations that have coordinates, sorted by descending passenger traffic.

    `department` is matched against the first two characters of the commune code, which is sufficient
    because the overseas departments have no railway.
    """
    geolocated = stations.filter(HAS_POSITION).withColumn(
        "department", substring("code_commune", 1, 2)
    )
    filtered = _apply_filters(
        geolocated, department=department, code_commune=city
    ).drop("department")
    return paginate(
        filtered, [sort_key("frequentation", "desc"), asc("code_uic")], page
    )


def list_prices(
    prices: DataFrame,
    city: str | None = None,
    dwelling_type: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of prices by city and dwelling type."""
    filtered = _apply_filters(prices, code_commune=city, type_local=dwelling_type)
    return paginate(filtered, [asc("code_commune"), asc("type_local")], page)


def suggest_cities(
    cities: DataFrame, search_terms: Sequence[str], size: int = 8
) -> DataFrame:
    """Return the highest-priced cities whose name contains each search term, ignoring case but not accents."""
    terms = call("array", (f"lower(trim({literal(term)}))" for term in search_terms))
    term_expr = f"explode(filter(array_distinct(cast({terms} AS array<string>)), t -> contains(lower(nom_commune), t)))"
    matches = materialize(
        cities.select(
            *aliased_columns(term=term_expr),
            "code_commune",
            "nom_commune",
            "prix_m2_median",
        )
    )
    top_matches = top_per_key(
        matches, ["term"], ["prix_m2_median DESC", "code_commune"], size, "match_no"
    )
    totals = matches.groupBy("term").agg(*aliased_columns(total="count(*)"))
    return join_copartitioned(top_matches, totals, ["term"]).select(
        "term", "match_no", *matches.columns[1:], "total"
    )


def get_top_cities_by_sales(
    cities: DataFrame, per_department: int = 200, num_popular: int = 4
) -> DataFrame:
    """Return the top cities by sales count in each department, flagging the top `num_popular` nationwide."""
    output_columns = (
        "code_commune",
        "nom_commune",
        "year",
        "nb_transactions",
        "prix_m2_median",
    )
    cities = materialize(cities.select("code_departement", *output_columns))
    popular_cities = cities.orderBy(desc("nb_transactions"), "code_commune").limit(
        num_popular
    )
    is_popular = array_contains(
        popular_cities.agg(collect_list("code_commune")).scalar(), col("code_commune")
    )
    with_department = cities.filter("code_departement IS NOT NULL")
    order_by = ["nb_transactions DESC", "code_commune"]
    ranked = top_per_key(
        with_department,
        ["code_departement"],
        order_by,
        per_department,
        "department_rank",
    )
    return ranked.select(
        "code_departement",
        "department_rank",
        *output_columns,
        is_popular.alias("popular"),
    )
