"""Incremental updates to facility counts from documents that may arrive out of order."""

from pyspark.sql import DataFrame

from marketlens.catalog import FACILITIES_WITH_LINEAGE
from marketlens.operators.ranking import first_per_key
from marketlens.silver.cubes import delivered_facilities
from marketlens.storage.lake import Lake
from marketlens.storage.merges import replace_rows, read_existing_rows
from marketlens.storage.scratch import materialize
from marketlens.streaming.runner import current, process_available_batches


def _upsert_observations(batch_df: DataFrame, lake: Lake) -> None:
    """Upsert the batch, keeping the latest ingested row per key. Reads only its vintages and departments."""
    if not lake.holds(FACILITIES_WITH_LINEAGE):
        lake.write(FACILITIES_WITH_LINEAGE, delivered_facilities(batch_df))
        return
    incoming_df = materialize(delivered_facilities(batch_df))
    existing_df = materialize(
        read_existing_rows(lake.silver, FACILITIES_WITH_LINEAGE, incoming_df)
    )
    latest_df = first_per_key(
        existing_df.unionByName(incoming_df),
        FACILITIES_WITH_LINEAGE.key,
        ["ingested_at DESC", "doc_id DESC"],
    )
    replace_rows(lake.silver, FACILITIES_WITH_LINEAGE, existing_df, latest_df)


def maintain_facilities(documents: DataFrame, lake: Lake) -> DataFrame:
    """Update and return the facility table. Conflicts are resolved by ingestion time, not file arrival order."""
    process_available_batches(
        documents,
        lake,
        "facilities",
        lambda batch_df, _: _upsert_observations(batch_df, lake),
    )
    return current(lake.silver, FACILITIES_WITH_LINEAGE)
