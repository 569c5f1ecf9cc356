"""Jobs that write the cleaned (silver) tables.

A scoped run writes the same rows as a full run to the partitions in scope and leaves all other
partitions untouched. In-scope partitions with no output rows are also left untouched unless
`prune` is set, in which case the data in scope matches a full rebuild.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marketlens import catalog
from marketlens.functions.sql import exprs, aliased_columns, is_in, struct
from marketlens.plans.scope import FULL_SCOPE, Scope
from marketlens.silver import cubes, sales, stations
from marketlens.sources.raw import RawSource
from marketlens.sources.schemas import (
    CENSUS_CUBE,
    FACILITY_CUBE,
    INCOME_CUBE,
    RAW_TABLES,
    Cube,
)
from marketlens.storage.lake import Lake
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import RowCounter, Partitions, Table

log = logging.getLogger(__name__)

REMOVED_ROWS = Table(
    "removed_transaction_rows", f"{RAW_TABLES['mutations']}, outcome string", key=()
)


@dataclass(frozen=True)
class RowCounts:
    """The number of raw rows or documents a job read and the number of rows it wrote."""

    table: str
    read: int
    written: int


def _write_and_count(
    table: Table,
    df: DataFrame,
    lake: Lake,
    get_read_count: Callable[[], int],
    replace_partitions: Partitions | None = None,
) -> RowCounts:
    nb_written = lake.silver.write(table, df, replace_partitions)
    counts = RowCounts(table.name, get_read_count(), nb_written)
    log.info("%s: read %d rows, wrote %d", counts.table, counts.read, counts.written)
    return counts


def _with_row_counter(
    raw: RawSource, table_name: str, df: DataFrame
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the DataFrame and a callable that gives its row count after it has been consumed.

    Parquet is counted without reading any column, preserving predicate pushdown. Text files are counted during the scan.
    """
    if raw.has_table(table_name):
        return df, df.count
    counter = RowCounter(df)
    return counter.rows, counter.total


def clean_sales(
    raw: RawSource, lake: Lake, scope: Scope = FULL_SCOPE, prune: bool = False
) -> RowCounts:
    """Clean and write the sales whose year and department are in scope.

    Reads all source files because a transaction's rows can span several files from any year.
    `rerun_sales_year` gives up that completeness guarantee for a much smaller scan.
    """
    transactions, get_read_count = _with_row_counter(
        raw, "mutations", raw.transactions()
    )
    in_scope = scope.covers_year("year") & scope.covers_department("code_departement")
    df = sales.clean_sales(transactions, catalog.SALES_WITH_LINEAGE.columns, in_scope)
    return _write_and_count(
        catalog.SALES_WITH_LINEAGE,
        df,
        lake,
        get_read_count,
        in_scope if prune else None,
    )


def rerun_sales_year(
    raw: RawSource, lake: Lake, year: int, departments: Sequence[str] = ()
) -> DataFrame:
    """Reprocess one stored year, or some of its departments, reading only the matching source files.

    This is a cheap way to ingest late-arriving data. Sales in those files that belong to other years or
    departments are excluded, since they would overwrite an entire partition. Returns each stored
    partition's totals, its previous row count and whether it was overwritten.
    """

    def build_scope_predicate(year_column: str, department_column: str) -> str:
        return f"{year_column} = {year:d} AND {is_in(department_column, departments) if departments else 'true'}"

    stats_before = materialize(
        _sales_partition_stats(lake).selectExpr(
            "folder", "struct(nb_sales, file) AS earlier"
        )
    )
    source_df = raw.transactions().filter(
        build_scope_predicate("file_year", "file_departement")
    )
    transactions, get_read_count = _with_row_counter(raw, "mutations", source_df)
    df = sales.clean_sales(transactions, catalog.SALES_WITH_LINEAGE.columns).filter(
        build_scope_predicate("year", "code_departement")
    )
    _write_and_count(catalog.SALES_WITH_LINEAGE, df, lake, get_read_count)
    comparison_columns = aliased_columns(
        nb_sales_before="coalesce(earlier.nb_sales, 0)",
        replaced="file IS DISTINCT FROM earlier.file",
    )
    stats_after = _sales_partition_stats(lake).join(stats_before, "folder", "left")
    return stats_after.select(
        "folder.*", "nb_sales", "total_value", *comparison_columns
    )


def _sales_partition_stats(lake: Lake) -> DataFrame:
    """Return each partition's totals and one of its file names, which changes whenever it is rewritten."""
    return (
        lake.read(catalog.SALES)
        .withColumns(exprs(file="input_file_name()"))
        .groupBy(*catalog.SALES.partition_by, "file")
        .agg(*aliased_columns(nb_sales="count(*)", total_value="sum(valeur_fonciere)"))
        .groupBy(*aliased_columns(folder=struct(*catalog.SALES.partition_by)))
        .agg(
            *aliased_columns(
                nb_sales="sum(nb_sales)",
                total_value="sum(total_value)",
                file="min(file)",
            )
        )
    )


def quarantine_removed_rows(raw: RawSource, lake: Lake) -> DataFrame:
    """Quarantine rejected raw rows with the rejection reason. Returns row counts per source file and outcome."""
    lake.audit.write(REMOVED_ROWS, sales.get_rejected_rows(raw.transactions()))
    return sales.build_cleaning_funnel(
        raw.transactions(), lake.audit.read(REMOVED_ROWS)
    )


def _clean_cube(
    table: Table,
    cube: Cube,
    flatten: Callable[[DataFrame], DataFrame],
    raw: RawSource,
    lake: Lake,
    scope: Scope,
    prune: bool,
) -> RowCounts:
    in_scope = scope.for_cube(cube).covers_year("year")
    documents, get_read_count = _with_row_counter(
        raw, cube.table, raw.documents(cube.slim).filter(in_scope)
    )
    df = flatten(documents)
    if "code_departement" in table.partition_by:
        in_scope &= scope.covers_department("code_departement")
        df = df.filter(in_scope)
    elif scope.departments:
        df = df.filter(scope.covers_commune("code_insee"))
        if "area" in table.derived:
            in_scope &= col("area").isin(
                *(department[:2] for department in scope.departments)
            )
        if lake.holds(table):
            # Partitions are overwritten in full, so include the existing rows of out-of-scope departments.
            lake.silver.recover(table)
            df = df.unionByName(
                lake.silver.read(table, in_scope).filter(
                    ~scope.covers_commune("code_insee")
                )
            )
    if table.derived and lake.holds(table) and not prune:
        # Subpartitions of a vintage only distribute its rows, so overwrite all of them for each output vintage.
        df, prune = materialize(df), True
        in_scope &= expr(
            is_in(
                "year",
                (row.year for row in df.select("year").dropna().distinct().collect()),
            )
        )
    return _write_and_count(
        table, df, lake, get_read_count, in_scope if prune else None
    )


def clean_population(
    raw: RawSource, lake: Lake, scope: Scope = FULL_SCOPE, prune: bool = False
) -> RowCounts:
    """Write the census totals for the vintage and departments in scope."""

    def flatten(documents: DataFrame) -> DataFrame:
        return cubes.population(documents, raw.communes())

    return _clean_cube(
        catalog.POPULATION, CENSUS_CUBE, flatten, raw, lake, scope, prune
    )


def clean_age_sex(
    raw: RawSource, lake: Lake, scope: Scope = FULL_SCOPE, prune: bool = False
) -> RowCounts:
    """Write the population by sex and age for the vintage and departments in scope."""
    return _clean_cube(
        catalog.AGE_SEX, CENSUS_CUBE, cubes.age_sex, raw, lake, scope, prune
    )


def clean_income(
    raw: RawSource, lake: Lake, scope: Scope = FULL_SCOPE, prune: bool = False
) -> RowCounts:
    """Write the median incomes for the vintage and departments in scope."""
    return _clean_cube(
        catalog.INCOME, INCOME_CUBE, cubes.income, raw, lake, scope, prune
    )


def clean_facilities(
    raw: RawSource, lake: Lake, scope: Scope = FULL_SCOPE, prune: bool = False
) -> RowCounts:
    """Write the facility counts for the vintage and departments in scope."""
    return _clean_cube(
        catalog.FACILITIES_WITH_LINEAGE,
        FACILITY_CUBE,
        cubes.delivered_facilities,
        raw,
        lake,
        scope,
        prune,
    )


def clean_stations(raw: RawSource, lake: Lake) -> RowCounts:
    """Overwrite the entire station table, since its source is a single national snapshot."""
    counter = RowCounter(raw.stations())
    return _write_and_count(
        catalog.STATIONS,
        stations.clean_stations(counter.rows, raw.station_traffic()),
        lake,
        counter.total,
    )


_SCOPED_JOBS = {
    catalog.SALES: clean_sales,
    catalog.POPULATION: clean_population,
    catalog.AGE_SEX: clean_age_sex,
    catalog.INCOME: clean_income,
    catalog.FACILITIES: clean_facilities,
}


def clean(
    table: Table,
    raw: RawSource,
    lake: Lake,
    scope: Scope = FULL_SCOPE,
    prune: bool = False,
) -> RowCounts:
    """Run the cleaning job for the given table."""
    return (
        clean_stations(raw, lake)
        if table == catalog.STATIONS
        else _SCOPED_JOBS[table](raw, lake, scope, prune)
    )
