"""Coverage gaps in the enrichment sources for cities that have sales."""

from pyspark.sql import DataFrame

from marketlens.functions.aggregates import sum_where
from marketlens.functions.sql import aliased_columns, struct
from marketlens.storage.scratch import materialize

# Maps each gap metric to the profile column that is null when the source has no data for a city.
COVERAGE_GAP_COLUMNS = {
    "no_population": "population",
    "no_income": "revenu_median",
    "no_age_profile": "pct_moins25",
    "no_amenities": "niveau_equipement",
    "no_transport": "desserte_class",
}
VINTAGE_COLUMNS = {"old_population": "insee_ref_year", "old_income": "revenu_ref_year"}


def source_coverage(profiles: DataFrame) -> DataFrame:
    """Count, per department, the cities with missing or stale data from each source and the sales in incomplete cities."""
    cities = materialize(
        profiles.select(
            "code_departement",
            "nb_transactions",
            *COVERAGE_GAP_COLUMNS.values(),
            *VINTAGE_COLUMNS.values(),
        )
    )
    latest_vintages = cities.selectExpr(
        struct(**{column: f"max({column})" for column in VINTAGE_COLUMNS.values()})
    ).scalar()
    is_incomplete = " OR ".join(
        f"{column} IS NULL" for column in COVERAGE_GAP_COLUMNS.values()
    )
    counts = aliased_columns(
        nb_cities="count(*)",
        **{
            name: f"count_if({column} IS NULL)"
            for name, column in COVERAGE_GAP_COLUMNS.items()
        },
        **{
            name: f"count_if({column} < newest.{column})"
            for name, column in VINTAGE_COLUMNS.items()
        },
        nb_incomplete=f"count_if({is_incomplete})",
        incomplete_transactions=sum_where("nb_transactions", is_incomplete),
    )
    return (
        cities.withColumn("newest", latest_vintages)
        .groupBy("code_departement")
        .agg(*counts)
    )
