"""Incrementally merge new deliveries into the sales and city metrics tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlens.catalog import CITY_METRICS, SALES, SALES_WITH_LINEAGE
from marketlens.functions.sql import case, exprs, aliased_columns, struct
from marketlens.gold.market import (
    CITY_YEAR,
    city_metrics,
    city_sales,
    filter_dated_sales,
)
from marketlens.plans.publishing import merge_served, overwrite_serving_table
from marketlens.plans.sales_updates import (
    filter_by_transaction_ids,
    read_sales_for_periods,
    update_sales,
)
from marketlens.silver.sales import (
    IS_DWELLING_SALE,
    clean_sales,
    flag_clean_transactions,
)
from marketlens.storage.lake import Lake
from marketlens.storage.merges import DELETED_COLUMN
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import Table

HEADLINE_FIGURES = ("nb_transactions", "prix_m2_median", "prix_m2_mean")
CHANGES_SCHEMA = (
    f"{CITY_METRICS.ddl}, {DELETED_COLUMN} boolean, "
    "previous struct<nb_transactions bigint, prix_m2_median double, prix_m2_mean double>"
)


def start(
    transactions: DataFrame, demographics: DataFrame, lake: Lake, until: datetime
) -> None:
    """Initialize the sales and city metrics tables, if missing, from the rows ingested before `until`."""
    if not lake.holds(SALES):
        lake.write(
            SALES_WITH_LINEAGE,
            clean_sales(
                transactions.filter(col("ingested_at") < until),
                SALES_WITH_LINEAGE.columns,
            ),
        )
    if not lake.holds(CITY_METRICS):
        overwrite_serving_table(
            CITY_METRICS, city_metrics(lake.read(SALES), demographics), lake
        )


def merge_deliveries(
    transactions: DataFrame, demographics: DataFrame, lake: Lake, since: datetime
) -> DataFrame:
    """Merge the rows ingested at or after `since` and return the city-years whose headline metrics changed.

    Only transactions with a new dwelling row are revalidated, and only their city-years are recomputed.
    The merge is idempotent: its ID is derived from the new rows and its changes are persisted before they
    are published, so a rerun, even after an interruption, produces the same tables and the same result.
    """
    dwellings = transactions.filter(IS_DWELLING_SALE)
    new_dwellings = dwellings.filter(col("ingested_at") >= since)
    nb_rows, max_ingested_micros = new_dwellings.selectExpr(
        "count(*)", "unix_micros(max(ingested_at))"
    ).first()
    merge_id = f"{int(since.timestamp())}-{max_ingested_micros or 0}-{nb_rows}"
    progress = lake.progress("market_merge")
    changes_table = Table(
        f"market_changes/{merge_id}", CHANGES_SCHEMA, CITY_METRICS.key
    )

    def save_changes() -> int:
        transaction_ids = materialize(new_dwellings.select("id_mutation").distinct())
        flagged_transactions = materialize(
            flag_clean_transactions(
                filter_by_transaction_ids(dwellings, transaction_ids)
            ).filter("prix_m2 IS NOT NULL")
        )
        update_sales(flagged_transactions, lake)
        affected_keys = materialize(
            city_sales(filter_dated_sales(flagged_transactions))
            .select(*CITY_YEAR)
            .distinct()
        )
        stored = lake.read(CITY_METRICS).join(affected_keys, CITY_YEAR, "left_semi")
        return lake.audit.write(
            changes_table,
            _diff_city_metrics(
                stored,
                city_metrics(read_sales_for_periods(affected_keys, lake), demographics),
            ),
        )

    lake.recover(CITY_METRICS)
    progress.once(merge_id, save_changes)
    changes = lake.audit.read(changes_table)
    progress.once(
        f"{merge_id}-served", lambda: merge_served(CITY_METRICS, changes, lake)
    )
    return _headline_changes(changes)


def _diff_city_metrics(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    metrics = struct(*(name for name in CITY_METRICS.columns if name not in CITY_YEAR))
    previous_metrics = struct(*(f"stored.{name}" for name in HEADLINE_FIGURES))
    return (
        recomputed.join(
            stored.select(*CITY_YEAR, *aliased_columns(stored=metrics)),
            CITY_YEAR,
            "full",
        )
        .filter(f"{metrics} IS DISTINCT FROM stored")
        .withColumns(
            exprs(
                previous=previous_metrics, **{DELETED_COLUMN: "nb_transactions IS NULL"}
            )
        )
    )


def _headline_changes(changes: DataFrame) -> DataFrame:
    change_type = case(
        {DELETED_COLUMN: "'delete'", "previous.nb_transactions IS NULL": "'insert'"},
        otherwise="'update'",
    )
    before_after_columns = (
        column
        for name in HEADLINE_FIGURES
        for column in (f"previous.{name} AS {name}_before", f"{name} AS {name}_after")
    )
    changed = changes.filter(f"{struct(*HEADLINE_FIGURES)} IS DISTINCT FROM previous")
    return changed.selectExpr(
        *CITY_YEAR, f"{change_type} AS change", *before_after_columns
    )
