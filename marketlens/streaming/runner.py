"""Helpers for reading file streams and running them until all available data is processed."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.frames import literal_rows
from marketlens.sources.schemas import RAW_TABLES
from marketlens.storage.database import Store
from marketlens.storage.lake import Lake
from marketlens.storage.merges import upsert
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import FolderStore, Table


def read_raw_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a stream, from a folder of incoming Parquet files or from a single file."""
    reader = spark.readStream.schema(RAW_TABLES[table_name])
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob, so convert the path to a glob that matches only itself.
    return reader.parquet(re.sub(r"(\w)/*$", r"[\1]", path))


def process_available_batches(
    stream_df: DataFrame,
    lake: Lake,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each micro-batch and its ID until all available files are processed.

    A later call with the same `stream_name` resumes from the checkpoint and replays any unfinished batch with its ID.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option(
            "checkpointLocation", f"{lake.maintained.root}/checkpoints/{stream_name}"
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(store: Store, table: Table) -> DataFrame:
    """Read a stream's target table, which is empty before the first batch."""
    is_new = isinstance(store, FolderStore) and not store.holds(table)
    return literal_rows(store.spark, [], table.ddl) if is_new else store.read(table)


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, lake: Lake, table: Table
) -> DataFrame:
    """Upsert the groups updated by each micro-batch of a streaming aggregation, and return the table."""
    process_available_batches(
        aggregate_df,
        lake,
        table.name,
        lambda batch_df, _: upsert(lake.maintained, table, materialize(batch_df)),
    )
    return current(lake.maintained, table)
