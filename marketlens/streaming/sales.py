"""Incremental updates to the sales table and monthly prices from raw transaction rows.

A second dwelling row can arrive years after the first, so no watermark could ever finalize a transaction.
Instead of holding them all in Spark's state store, each stream keeps a narrow ledger table, sorted by ID, of every
transaction it has seen, the batch it first appeared in, and where its sale was published. A stream validates
a transaction using only the rows it receives, so it must receive all of them.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketlens.catalog import BY_YEAR, PRICE_TREND, SALES
from marketlens.functions.sql import exprs
from marketlens.gold.market import city_sales, filter_dated_sales, price_trend
from marketlens.plans.publishing import merge_served, overwrite_serving_table
from marketlens.plans.sales_updates import (
    filter_by_transaction_ids,
    read_sales_for_periods,
    update_sales,
)
from marketlens.session import run_concurrently
from marketlens.silver.sales import flag_clean_transactions
from marketlens.storage.compaction import compact
from marketlens.storage.lake import Lake
from marketlens.storage.merges import DELETED_COLUMN, SPARE_FILES, matching
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import Table
from marketlens.streaming.runner import current, process_available_batches

LEDGER = Table(
    "ledger",
    "id_mutation string, first_batch bigint, is_clean boolean, "
    "year int, month int, code_departement string, code_commune string",
    key=SALES.key,
    partition_by=BY_YEAR,
)


def _apply_sales_batch(
    batch_df: DataFrame, batch_id: int, lake: Lake, stream_name: str
) -> DataFrame:
    """Upsert a batch's new sales, retract those that gain another dwelling, and return both sets of changes.

    A replayed batch ignores its own ledger entries, so it produces the same changes.
    """
    ledger = replace(LEDGER, name=f"{stream_name}_ledger")
    new_df = incoming_df = materialize(flag_clean_transactions(batch_df))
    # A new transaction that isn't clean is retracted too, since a batch job may have published its first dwelling.
    changes_df = new_df.filter("prix_m2 IS NOT NULL")
    if batch_id > 0:
        lake.maintained.recover(ledger)
        history_df = lake.maintained.read(ledger).filter(col("first_batch") < batch_id)
        seen_df = materialize(
            filter_by_transaction_ids(history_df, incoming_df).distinct()
        )
        new_df = materialize(matching(incoming_df, seen_df, ledger.key, "left_anti"))
        retracted_df = seen_df.filter("is_clean").withColumns(exprs(is_clean="false"))
        changes_df = new_df.filter("prix_m2 IS NOT NULL").unionByName(
            retracted_df, allowMissingColumns=True
        )

    def append_to_ledger() -> None:
        lake.maintained.append(
            ledger,
            new_df.withColumn("first_batch", lit(batch_id)).hint("rebalance", *BY_YEAR),
        )
        if (batch_id + 1) % SPARE_FILES == 0:
            compact(lake.maintained, ledger, spare_files=SPARE_FILES)

    run_concurrently(
        lake.spark, [append_to_ledger, lambda: update_sales(changes_df, lake)]
    )
    return changes_df


def maintain_sales(transactions: DataFrame, lake: Lake) -> DataFrame:
    """Update the sales table from a stream of raw transactions, and return it."""
    process_available_batches(
        transactions,
        lake,
        "sales",
        lambda batch_df, batch_id: _apply_sales_batch(
            batch_df, batch_id, lake, "sales"
        ),
    )
    return current(lake.silver, SALES)


def _recompute_affected_months(changes_df: DataFrame, lake: Lake) -> None:
    """Recompute each city and month with added or retracted sales, deleting those with no sales left."""
    if not lake.holds(PRICE_TREND):
        overwrite_serving_table(PRICE_TREND, price_trend(lake.read(SALES)), lake)
        return
    join_keys = list(PRICE_TREND.key)
    affected_months_df = materialize(
        city_sales(filter_dated_sales(changes_df)).select(*join_keys).distinct()
    )
    trend_df = affected_months_df.join(
        price_trend(read_sales_for_periods(affected_months_df, lake)), join_keys, "left"
    )
    merge_served(
        PRICE_TREND,
        materialize(
            trend_df.withColumns(exprs(**{DELETED_COLUMN: "nb_transactions IS NULL"}))
        ),
        lake,
    )


def maintain_price_trend(transactions: DataFrame, lake: Lake) -> DataFrame:
    """Update the sales table and its exact monthly medians from a stream of raw transactions; return the medians."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _recompute_affected_months(
            _apply_sales_batch(batch_df, batch_id, lake, "price_trend"), lake
        )

    process_available_batches(transactions, lake, "price_trend", process_batch)
    return current(lake.gold, PRICE_TREND)
