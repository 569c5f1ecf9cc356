"""Analytical queries: scores, recommendations, trends, narrative insights and models."""

from pyspark.sql import DataFrame, SparkSession

from marketlens import catalog
from marketlens.analytics import (
    buyers,
    comparables,
    comparisons,
    distributions,
    narrative,
    price_index,
    resales,
    scoring,
    segments,
    surroundings,
    trends,
    valuation,
)
from marketlens.plans.tables import Tables
from marketlens.silver.sales import clean_sales
from marketlens.storage.scratch import create_scratch_folder

COMMUTER = scoring.Buyer(
    budget_total=250_000,
    surface=70,
    weights=scoring.Weights(budget=80, transport=70, services=30, jeune=0),
    equipement_min="Équipée",
    distance_gare_max=10,
)


def city_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's sub-scores, score out of 100 and rank using the default weights."""
    return scoring.rank_cities(Tables.at(spark, folder).city_profiles()).drop(
        "passes", "surface_atteignable"
    )


def city_ranking_for_buyer(
    spark: SparkSession, folder: str, buyer: scoring.Buyer = COMMUTER
) -> DataFrame:
    """Score and rank every city for one buyer, with a criteria match flag and the affordable floor area."""
    return scoring.rank_cities(Tables.at(spark, folder).city_profiles(), buyer)


def department_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's mean metrics, most frequent classes, mean score and top city."""
    return scoring.department_rollup(
        scoring.with_scores(Tables.at(spark, folder).city_profiles())
    )


def buyer_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of cities matching each buyer's criteria, and the lowest price among them."""
    tables = Tables.at(spark, folder)
    return buyers.count_matching_cities(
        tables.raw.table("buyer_profiles"), tables.city_profiles()
    )


def buyer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 12 cities for each buyer's criteria, budget and weights."""
    tables = Tables.at(spark, folder)
    return buyers.recommendations(
        tables.raw.table("buyer_profiles"), tables.city_profiles()
    )


def buyer_department_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean score and number of matching cities per buyer and department."""
    tables = Tables.at(spark, folder)
    return buyers.department_scores(
        tables.raw.table("buyer_profiles"), tables.city_profiles()
    )


def buyer_affordable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Match the latest year's actual sales against each buyer's budget and desired floor area."""
    tables = Tables.at(spark, folder)
    sales_df = tables.sales(
        ["year", "type_local", "valeur_fonciere", "surface_reelle_bati"]
    )
    return buyers.affordable_sales(tables.raw.table("buyer_profiles"), sales_df)


def price_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's latest monthly price change, and its change over 12 months with sales."""
    return trends.momentum(Tables.at(spark, folder)[catalog.PRICE_TREND])


def monthly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's monthly prices in its latest year against its previous year with sales."""
    return trends.monthly_bars(Tables.at(spark, folder)[catalog.PRICE_TREND])


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's yearly prices, extended with a three-year linear forecast."""
    return trends.forecast(Tables.at(spark, folder).yearly_prices())


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the linear forecast on each city's latest year against a naive last-value baseline."""
    return trends.backtest(Tables.at(spark, folder).yearly_prices())


def resale_price_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual price growth per department from repeat sales."""
    return resales.resale_growth(
        clean_sales(Tables.at(spark, folder).raw.transactions(), resales.SALE_COLUMNS)
    )


def constant_mix_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chained, mix-adjusted annual price index per department and nationally."""
    return price_index.constant_mix_index(
        Tables.at(spark, folder).sales(price_index.SALE_COLUMNS)
    )


def radius_market_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return market prices within 10 km of each city, by year, dwelling type and floor area band."""
    tables = Tables.at(spark, folder).cleaned_once()
    return surroundings.radius_prices(
        tables.cities(), tables.sales(surroundings.SALE_COLUMNS)
    )


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sale's five nearest comparable sales from the preceding year and compare its price to theirs."""
    return comparables.comparable_sales(
        Tables.at(spark, folder).sales(comparables.SALE_COLUMNS)
    )


def affordability_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return city and population counts per year-over-year transition between affordability classes."""
    return trends.affordability_transitions(
        Tables.at(spark, folder)[catalog.CITY_METRICS]
    )


def dwelling_type_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's split of sales between houses and flats, and their relative prices."""
    return comparisons.dwelling_type_shares(
        Tables.at(spark, folder)[catalog.PRICE_BY_TYPE]
    )


def district_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each district's yearly price and sales to its city's, and rank it within the city."""
    tables = Tables.at(spark, folder)
    return comparisons.district_gaps(
        tables[catalog.DISTRICT_METRICS], tables[catalog.CITY_METRICS]
    )


def sale_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest station to each sale, and its distance."""
    tables = Tables.at(spark, folder)
    sales_df = tables.sales(["id_mutation", "longitude", "latitude"])
    return comparisons.with_nearest_station(sales_df, tables[catalog.STATIONS]).drop(
        "longitude", "latitude"
    )


def price_by_station_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return median prices by distance to the nearest station, per department and dwelling type."""
    tables = Tables.at(spark, folder)
    sales_df = tables.sales(
        ["code_departement", "type_local", "prix_m2", "longitude", "latitude"]
    )
    return comparisons.price_by_station_distance(sales_df, tables[catalog.STATIONS])


def _profiles_and_momentum(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables.at(spark, folder)
    return tables.city_profiles(), trends.momentum(tables[catalog.PRICE_TREND])


def city_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to six insights per city against national benchmarks, each with a tone and a metric value."""
    return narrative.build_insights(*_profiles_and_momentum(spark, folder))


def city_analysis_text(spark: SparkSession, folder: str) -> DataFrame:
    """Render each city's insights as titled paragraphs in French."""
    return narrative.build_paragraphs(*_profiles_and_momentum(spark, folder))


def city_summary_sentence(spark: SparkSession, folder: str) -> DataFrame:
    """Render each city's introductory summary in French."""
    return narrative.build_summaries(Tables.at(spark, folder).city_profiles())


def approx_city_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median price and floor area per city and year, in bounded memory."""
    sales_df = Tables.at(spark, folder).sales(
        ["code_commune", "year", "prix_m2", "surface_reelle_bati"]
    )
    return distributions.estimated_city_medians(sales_df)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price percentiles per dwelling type, by department and nationally."""
    sales_df = Tables.at(spark, folder).sales(
        ["code_departement", "type_local", "prix_m2"]
    )
    return distributions.estimated_price_quantiles(sales_df)


def price_outlier_trimming(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices per city and year after removing local outliers."""
    return distributions.trim_outliers(
        Tables.at(spark, folder).sales(["code_commune", "year", "prix_m2"])
    )


def commune_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model with six market segments, and return each city's segment."""
    return segments.segment_cities(
        Tables.at(spark, folder).city_profiles(), create_scratch_folder(spark, "model")
    )


def sale_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a price model on earlier years, save it, and return a prediction for each sale in the latest year."""
    sales_df = Tables.at(spark, folder).sales(valuation.SALE_COLUMNS)
    return valuation.predict_latest_year(
        sales_df, create_scratch_folder(spark, "model")
    )
