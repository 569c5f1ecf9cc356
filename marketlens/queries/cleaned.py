"""Queries on the cleaned (silver) layer."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens import catalog
from marketlens.plans import backfill, cleaning
from marketlens.plans.tables import Tables
from marketlens.silver import cubes, sales
from marketlens.sources.raw import RawSource
from marketlens.sources.schemas import CENSUS_CUBE
from marketlens.storage.lake import Lake
from marketlens.storage.stores import Table

FIRST_LOAD_TIME = datetime(2025, 1, 1, tzinfo=UTC)
RERUN_YEAR = 2024


def _clean_and_read(table: Table, spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake.scratch(spark)
    cleaning.clean(table, RawSource(spark, folder), lake)
    return lake.read(table)


def sales_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per valid single-dwelling sale, with its price per square metre."""
    return _clean_and_read(catalog.SALES, spark, folder)


def population_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return total population per commune and census vintage, with the official name, department and region."""
    return _clean_and_read(catalog.POPULATION, spark, folder)


def income_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return median annual income per commune and vintage."""
    return _clean_and_read(catalog.INCOME, spark, folder)


def age_sex_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return population per commune, vintage, sex and age band."""
    return _clean_and_read(catalog.AGE_SEX, spark, folder)


def facilities_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return facility counts per commune, vintage and facility type."""
    return _clean_and_read(catalog.FACILITIES, spark, folder)


def stations_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per station, with its commune, class, coordinates and latest passenger count."""
    return _clean_and_read(catalog.STATIONS, spark, folder)


def sales_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the first source year, resume for the remaining years, and return totals per stored partition."""
    transactions_df = RawSource(spark, folder).transactions()
    lake = Lake.scratch(spark)
    years = backfill.source_years(transactions_df)
    backfill.backfill(transactions_df, lake, years[:1])
    if failed_years := backfill.backfill(transactions_df, lake, years).failed:
        raise RuntimeError(f"the backfill failed for {failed_years}")
    return backfill.stored_totals(lake)


def sales_partition_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load sales ingested before 2025, reprocess 2024, and return each partition's totals before and after."""
    raw = RawSource(spark, folder)
    lake = Lake.scratch(spark)
    initial_load_df = raw.transactions().filter(col("ingested_at") < FIRST_LOAD_TIME)
    lake.write(
        catalog.SALES_WITH_LINEAGE,
        sales.clean_sales(initial_load_df, catalog.SALES_WITH_LINEAGE.columns),
    )
    return cleaning.rerun_sales_year(raw, lake, RERUN_YEAR)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows rejected by cleaning and return row counts per source file and outcome."""
    return cleaning.quarantine_removed_rows(
        RawSource(spark, folder), Lake.scratch(spark)
    )


def multi_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price per square metre of multi-dwelling transactions."""
    return sales.compute_multi_unit_prices(RawSource(spark, folder).transactions())


def commune_latest_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commune's region, size class, and latest population and income with their vintages."""
    return Tables.at(spark, folder).latest_figures()


def referential_from_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Extract commune and district reference data from the census documents."""
    raw = RawSource(spark, folder)
    return cubes.reconcile_embedded_directory(
        raw.documents(CENSUS_CUBE.slim), raw.communes()
    )


def population_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the census totals revised by later source deliveries."""
    return cubes.find_population_revisions(
        RawSource(spark, folder).documents(CENSUS_CUBE.slim)
    )
