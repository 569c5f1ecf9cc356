"""Selective reads and upserts of sales, shared by the incremental merge and the streaming jobs."""

from pyspark.sql import DataFrame

from marketlens.catalog import SALES, SALES_WITH_LINEAGE
from marketlens.functions.sql import exprs, literal, aliased_columns, is_in
from marketlens.gold.market import city_sales
from marketlens.storage.lake import Lake
from marketlens.storage.merges import DELETED_COLUMN, matching, upsert

# A larger predicate would cost more than it saves. It only prunes the scan; a join selects the exact rows.
MAX_PUSHDOWN_RANGES = 128


def _build_pushdown_predicate(conditions: list[str]) -> str:
    return (
        " OR ".join(["false", *conditions])
        if len(conditions) <= MAX_PUSHDOWN_RANGES
        else "true"
    )


def filter_by_transaction_ids(df: DataFrame, transaction_ids: DataFrame) -> DataFrame:
    """Return the rows whose `id_mutation` is in the materialized `transaction_ids`.

    IDs are prefixed with their year and increase within it, so a delivery's ID ranges prune most older files.
    """
    ids_by_prefix = transaction_ids.filter("id_mutation IS NOT NULL").groupBy(
        *aliased_columns(prefix="left(id_mutation, 5)")
    )
    id_ranges = ids_by_prefix.agg(
        *aliased_columns(low="min(id_mutation)", high="max(id_mutation)")
    ).take(MAX_PUSHDOWN_RANGES + 1)
    predicate = _build_pushdown_predicate(
        [
            f"id_mutation >= {literal(row.low)} AND id_mutation <= {literal(row.high)}"
            for row in id_ranges
        ]
    )
    return matching(
        df.filter(f"id_mutation IS NULL OR {predicate}"),
        transaction_ids,
        ["id_mutation"],
    )


def update_sales(flagged_transactions: DataFrame, lake: Lake) -> None:
    """Upsert the transactions flagged `is_clean` and delete the others from the partitions their rows specify."""
    upsert(
        lake.silver,
        SALES_WITH_LINEAGE,
        flagged_transactions.withColumns(exprs(**{DELETED_COLUMN: "NOT is_clean"})),
    )


def read_sales_for_periods(periods: DataFrame, lake: Lake) -> DataFrame:
    """Read the sales for the given city-years or city-months, pruning partitions by year and files by city code."""
    in_years = is_in(
        "year", (row.year for row in periods.select("year").distinct().collect())
    )
    # A district shares the first two characters of its code with its city.
    areas = (
        periods.selectExpr("left(code_commune, 2) AS area")
        .distinct()
        .take(MAX_PUSHDOWN_RANGES + 1)
    )
    predicate = _build_pushdown_predicate(
        [f"startswith(code_commune, {literal(row.area)})" for row in areas]
    )
    return matching(
        city_sales(lake.silver.read(SALES, in_years).filter(predicate)),
        periods,
        periods.columns,
    )
