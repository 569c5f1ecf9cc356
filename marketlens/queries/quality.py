"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from marketlens import catalog
from marketlens.plans.tables import Tables
from marketlens.quality import consistency, coverage, history, rules
from marketlens.quality.gate import run_gate
from marketlens.quality.packs import load_pack
from marketlens.sources.raw import RawSource
from marketlens.sources.schemas import CENSUS_CUBE
from marketlens.storage.lake import Lake


def quality_rules_check(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate rules of every type against the raw transactions."""
    results_df = rules.evaluate_rules(
        RawSource(spark, folder).transactions(), load_pack("raw_sales").rules
    )
    return results_df.select(*rules.RESULT_COLUMNS)


def _run_quality_gate(pack_name: str, spark: SparkSession, folder: str) -> DataFrame:
    pack = load_pack(pack_name)
    lake = Lake.scratch(spark)
    table = catalog.TABLES_BY_NAME[pack.table]
    lake.write(table, Tables.at(spark, folder)[table])
    return run_gate(pack, lake.read(table), lake).as_rows(spark)


def sales_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Write and validate the cleaned sales, and return one result per rule with the gate status."""
    return _run_quality_gate("sales", spark, folder)


def market_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Write and validate the city market table, and return one result per rule with the gate status."""
    return _run_quality_gate("market", spark, folder)


def demographics_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Write and validate the age profiles, and return one result per rule with the gate status."""
    return _run_quality_gate("demographics", spark, folder)


def mobility_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Write and validate the rail access table, and return one result per rule with the gate status."""
    return _run_quality_gate("mobility", spark, folder)


def services_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Write and validate the amenity table, and return one result per rule with the gate status."""
    return _run_quality_gate("services", spark, folder)


def quality_status_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Write the checks from each dataset's latest report as status rows for a data catalogue."""
    store = Lake.scratch(spark).audit
    history.sync_statuses(RawSource(spark, folder).quality_reports(), store)
    return store.read(history.STATUS_TABLE)


def quality_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every past quality run with its status, regression flag and consecutive failure count."""
    return history.verdict_history(RawSource(spark, folder).quality_reports())


def source_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per department, the cities with sales but missing population, income, age, amenity or rail data."""
    return coverage.source_coverage(Tables.at(spark, folder).city_profiles())


def census_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the census totals that don't reconcile with their breakdown by age band or sex."""
    return consistency.census_mismatches(
        RawSource(spark, folder).documents(CENSUS_CUBE.slim)
    )


def amenity_double_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure amenity double counting between city and district level in the three cities with districts."""
    return consistency.amenity_double_counts(
        Tables.at(spark, folder)[catalog.FACILITIES]
    )


def misplaced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales geocoded far outside their commune, flagging those with swapped latitude and longitude."""
    sales_df = Tables.at(spark, folder).sales(
        ["id_mutation", "code_commune", "longitude", "latitude"]
    )
    return consistency.misplaced_sales(sales_df)
