"""Compaction of the small files that repeated loads leave in a partitioned table."""

from pyspark.sql import DataFrame

from marketlens.functions.sql import exprs, aliased_columns
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import ROWS_PER_FILE, FolderStore, Partitions, Table


def get_partition_stats(
    store: FolderStore, table: Table, partitions: Partitions = "true"
) -> DataFrame:
    """Return the row count (`nb_rows`) and file count (`nb_files`) of each selected `partition`."""
    files_by_partition = store.data_files(table, partitions).groupBy(
        *aliased_columns(partition=table.partition)
    )
    return files_by_partition.agg(
        *aliased_columns(nb_rows="sum(nb_rows)", nb_files="count(*)")
    )


def compact(
    store: FolderStore,
    table: Table,
    rows_per_file: int = ROWS_PER_FILE,
    partitions: Partitions = "true",
    spare_files: int = 0,
) -> DataFrame:
    """Rewrite only the partitions whose file count exceeds what their rows require by more than `spare_files`.

    Row counts are verified before the old files are removed, and the next run recovers an interrupted one.
    Returns the partition stats from before compaction, with a `compacted` flag for each partition.
    """
    if rows_per_file < 1:
        raise ValueError("a file needs room for a row")
    table = store.as_stored(table)
    store.recover(table)
    needs_compaction = exprs(
        compacted=f"nb_files > ceil(nb_rows / {rows_per_file:d}) + {spare_files:d}"
    )
    stats = materialize(
        get_partition_stats(store, table, partitions).withColumns(needs_compaction)
    )
    if sizes := dict(
        stats.filter("compacted").select("partition", "nb_rows").collect()
    ):
        store.rewrite(
            table,
            sizes,
            store.read(table, table.within(sizes)),
            rows_per_file,
            expected_sizes=sizes,
        )
    return stats
