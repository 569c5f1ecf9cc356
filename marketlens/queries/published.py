"""Queries that build and publish the serving (gold) tables, individually or through refresh jobs."""

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens import catalog
from marketlens.gold import constraints
from marketlens.operators.frames import literal_rows, union_all
from marketlens.plans import market_merge, publishing, refresh
from marketlens.plans.tables import Tables
from marketlens.sources.raw import RawSource
from marketlens.storage.lake import Lake
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import Table

MERGE_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def _publish_and_read(table: Table, spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake.scratch(spark)
    publishing.publish(table, Tables.at(spark, folder), lake)
    return lake.read(table)


def city_metrics_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices, volume, population, income and affordability per city and sale year."""
    return _publish_and_read(catalog.CITY_METRICS, spark, folder)


def district_metrics_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return market metrics for the municipal districts of the three largest cities."""
    return _publish_and_read(catalog.DISTRICT_METRICS, spark, folder)


def price_trend_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median price and number of sales per city and month."""
    return _publish_and_read(catalog.PRICE_TREND, spark, folder)


def price_by_type_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median price and floor area of houses and flats per city, across all years."""
    return _publish_and_read(catalog.PRICE_BY_TYPE, spark, folder)


def age_profile_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age distribution and share of women per commune and census vintage."""
    return _publish_and_read(catalog.AGE_PROFILE, spark, folder)


def stations_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stations, with municipal districts mapped to their parent city."""
    return _publish_and_read(catalog.CITY_STATIONS, spark, folder)


def commune_transport_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commune's stations and traffic, falling back to the nearest station if it has none."""
    return _publish_and_read(catalog.TRANSPORT, spark, folder)


def commune_services_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commune's amenity counts and amenity level."""
    return _publish_and_read(catalog.SERVICES, spark, folder)


def gold_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load cities and stations with database constraints enforced, and return violations by row and column."""
    tables = Tables.at(spark, folder)
    lake = Lake.scratch(spark)
    targets = (catalog.CITY_METRICS, catalog.CITY_STATIONS)
    publishing.load_for_application(tables, lake.gold, lake, targets)
    return union_all(
        constraints.explode_violations(constraints.CONSTRAINTS[table.name], lake.audit)
        for table in targets
    )


def serving_tables_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Load all serving tables with the application's names and constraints, and read back their control totals."""
    lake = Lake.scratch(spark)
    return publishing.load_for_application(
        Tables.at(spark, folder).cleaned_once(), lake.gold, lake
    )


def city_metrics_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the market table as of 1 July 2025, merge data ingested since, and return the changed city-year rows."""
    tables = Tables.at(spark, folder)
    lake = Lake.scratch(spark)
    transactions_df = tables.raw.transactions()
    commune_stats_df = materialize(tables.latest_figures())
    market_merge.start(transactions_df, commune_stats_df, lake, until=MERGE_TIME)
    return market_merge.merge_deliveries(
        transactions_df, commune_stats_df, lake, since=MERGE_TIME
    )


def _run_refresh_job(
    job: refresh.RefreshJob, spark: SparkSession, folder: str
) -> DataFrame:
    statuses = refresh.refresh(job, RawSource(spark, folder), Lake.scratch(spark))
    schema = "table_name string, nb_rows bigint, critical_failures int, warnings int, gate_passed boolean"
    return literal_rows(spark, [asdict(status) for status in statuses], schema)


def housing_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales, population and income, build and validate five serving tables, and return each table's status."""
    return _run_refresh_job(refresh.HOUSING, spark, folder)


def mobility_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stations, build and validate the station and rail access tables, and return each table's status."""
    return _run_refresh_job(refresh.MOBILITY, spark, folder)


def amenities_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the facility documents, build and validate the amenity table, and return each table's status."""
    return _run_refresh_job(refresh.AMENITIES, spark, folder)
