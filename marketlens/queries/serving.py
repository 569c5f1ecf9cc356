"""Application queries over the serving tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlens import catalog
from marketlens.analytics.scoring import with_scores
from marketlens.operators.frames import union_with_label
from marketlens.operators.paging import Page
from marketlens.plans.tables import Tables
from marketlens.serving import exports, listings, maps, national, profiles
from marketlens.storage.scratch import materialize, create_scratch_folder

PARIS = "75056"
SEARCH_TEXTS = ("saint", " É ", "-SUR-", "l'", "ville", "zzz")
MAP_ZOOMS = (5, 8, 11)


def _union_pages(*pages: DataFrame) -> DataFrame:
    return union_with_label("request", dict(enumerate(pages, start=1)))


def city_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the map feed: one JSON object per city with its latest market metrics and local indicators."""
    return exports.write_json_feed(
        Tables.at(spark, folder).city_profiles(), create_scratch_folder(spark, "feed")
    )


def city_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON document per city with its profile, yearly history and monthly trend."""
    return exports.write_json_feed(
        Tables.at(spark, folder).city_details(), create_scratch_folder(spark, "feed")
    )


def district_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's latest metrics and yearly history."""
    return profiles.build_district_details(
        Tables.at(spark, folder)[catalog.DISTRICT_METRICS]
    )


def city_list_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return four city list pages: highest prices, a department filter, a name search and an unknown sort column."""
    id_columns = ("code_commune", "nom_commune", "code_departement")
    metric_columns = [name for name in listings.CITY_SORTS if name not in id_columns]
    cities = materialize(
        Tables.at(spark, folder).city_profiles().select(*id_columns, *metric_columns)
    )
    return _union_pages(
        listings.list_cities(cities),
        listings.list_cities(
            cities, department="59", sort="affordability_years", direction="asc"
        ),
        listings.list_cities(
            cities, name="SAINT", sort="nom_commune", direction="asc", page=Page(2, 5)
        ),
        listings.list_cities(cities, sort="rating", direction="asc", page=Page(3, 20)),
    )


def district_list_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return three district list pages: unfiltered, filtered by city and filtered by department."""
    id_columns = (
        "code_arrondissement",
        "year",
        "nom_arrondissement",
        "code_commune_parent",
        "code_departement",
    )
    metric_columns = (
        "prix_m2_median",
        "nb_transactions",
        "population",
        "revenu_median",
        "affordability_years",
    )
    districts = materialize(
        Tables.at(spark, folder).districts().select(*id_columns, *metric_columns)
    )
    return _union_pages(
        listings.list_districts(districts),
        listings.list_districts(
            districts,
            city=PARIS,
            sort="prix_m2_median",
            direction="desc",
            page=Page(2, 8),
        ),
        listings.list_districts(districts, department="13", sort="affordability_years"),
    ).drop("code_departement")


def station_list_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return four station list pages: nationwide, a department, a city and an overseas department."""
    stations = materialize(Tables.at(spark, folder)[catalog.CITY_STATIONS])
    return _union_pages(
        listings.list_stations(stations, page=Page(2, 2000)),
        listings.list_stations(stations, department="59", page=Page(1, 200)),
        listings.list_stations(stations, city=PARIS, page=Page(1, 200)),
        listings.list_stations(stations, department="971", page=Page(1, 200)),
    )


def price_by_type_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return three pages of prices by dwelling type: unfiltered, filtered by city and filtered by type."""
    prices = materialize(Tables.at(spark, folder)[catalog.PRICE_BY_TYPE])
    return _union_pages(
        listings.list_prices(prices, page=Page(2, 50)),
        listings.list_prices(prices, city=PARIS),
        listings.list_prices(prices, dwelling_type="Appartement", page=Page(1, 200)),
    )


def city_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight city suggestions for each sample search term."""
    return listings.suggest_cities(Tables.at(spark, folder).cities(), SEARCH_TEXTS)


def top_cities_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 cities by sales count in each department, flagging the top four nationwide."""
    return listings.get_top_cities_by_sales(Tables.at(spark, folder).cities())


def district_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the districts to CSV, sorted from most to least affordable."""
    ranked_districts = exports.rank_districts(Tables.at(spark, folder).districts())
    exports.write_spreadsheet(
        ranked_districts, "row_no", create_scratch_folder(spark, "spreadsheet")
    )
    return ranked_districts


def national_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row national summary."""
    return national.build_national_summary(Tables.at(spark, folder).city_profiles())


def national_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return national prices and sales per year, weighting each city by its sales count."""
    return national.aggregate_by_year(Tables.at(spark, folder)[catalog.CITY_METRICS])


def national_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national price and sales per month, weighting each city by its sales count."""
    return national.aggregate_by_month(Tables.at(spark, folder)[catalog.PRICE_TREND])


def national_price_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national price and floor area per dwelling type, weighting each city by its sales count."""
    return national.aggregate_by_dwelling_type(
        Tables.at(spark, folder)[catalog.PRICE_BY_TYPE]
    )


def national_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national summary, yearly history and monthly trend in the city detail format."""
    return Tables.at(spark, folder).detail(national.COUNTRY_CODE)


def region_weighted_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weighted mean price, income, affordability and under-25 share per region and nationwide."""
    return national.compute_regional_means(Tables.at(spark, folder).city_profiles())


def map_grid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster city markers at three zoom levels, with Paris selected."""
    return maps.cluster_cities_by_grid(
        Tables.at(spark, folder).cities(), MAP_ZOOMS, selected=PARIS
    )


def map_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounding box of the cities in each department and nationwide."""
    return maps.compute_bounding_boxes(Tables.at(spark, folder).cities())


def map_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's legend band for the score, price and working-age layers."""
    return maps.assign_legend_bands(
        with_scores(Tables.at(spark, folder).city_profiles())
    )


def city_indicators_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's age shares, amenity counts and sub-scores in long format for charts."""
    return maps.build_chart_indicators(
        with_scores(Tables.at(spark, folder).city_profiles())
    )
