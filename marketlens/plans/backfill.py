"""Backfill the sales table one source year at a time."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlens.catalog import SALES_WITH_LINEAGE
from marketlens.functions.sql import aliased_columns
from marketlens.operators.frames import literal_rows
from marketlens.silver.sales import clean_sales
from marketlens.storage.lake import Lake
from marketlens.storage.merges import replace_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """The source years of a backfill run, grouped by outcome."""

    done: list[int]
    skipped: list[int]
    failed: list[int]


def source_years(transactions: DataFrame) -> list[int]:
    return sorted(
        row.file_year for row in transactions.select("file_year").distinct().collect()
    )


def _read_stored_sales(lake: Lake) -> DataFrame:
    return (
        lake.read(SALES_WITH_LINEAGE)
        if lake.holds(SALES_WITH_LINEAGE)
        else literal_rows(lake.spark, [], SALES_WITH_LINEAGE.ddl)
    )


def stored_totals(lake: Lake) -> DataFrame:
    """Return the stored sales count, source year count and total value per sale year and department."""
    totals = aliased_columns(
        nb_sales="count(*)",
        nb_source_years="count(DISTINCT file_year)",
        total_value="sum(valeur_fonciere)",
    )
    return (
        _read_stored_sales(lake).groupBy(*SALES_WITH_LINEAGE.partition_by).agg(*totals)
    )


def _backfill_year(transactions: DataFrame, lake: Lake, year: int) -> None:
    """Replace the rows from one source year across all partitions that contain them."""
    is_source_year = col("file_year") == year
    sales = clean_sales(transactions.filter(is_source_year), SALES_WITH_LINEAGE.columns)
    if not lake.holds(SALES_WITH_LINEAGE):
        lake.write(SALES_WITH_LINEAGE, sales.limit(0))
    lake.silver.recover(SALES_WITH_LINEAGE)
    existing_sales = lake.read(SALES_WITH_LINEAGE).filter(is_source_year)
    if existing_sales.count():
        replace_rows(lake.silver, SALES_WITH_LINEAGE, existing_sales, sales)
    else:
        lake.silver.append(SALES_WITH_LINEAGE, sales)


def backfill(
    transactions: DataFrame, lake: Lake, years: Iterable[int]
) -> BackfillReport:
    """Backfill each source year independently, skipping completed years and continuing after failures."""
    progress = lake.progress("backfill")
    report = BackfillReport([], [], [])
    for year in sorted(set(years)):
        if progress.is_finished(str(year)):
            report.skipped.append(year)
            continue
        try:
            _backfill_year(transactions, lake, year)
            progress.finish(str(year), "filled")
            report.done.append(year)
        except Exception:
            log.exception("the backfill of %d failed", year)
            report.failed.append(year)
    log.info("backfill: %s", report)
    return report
