"""Inserts, updates and deletes on a stored table.

Only actual differences are written, so merges are idempotent and safe to retry after an interruption.
Inserts are appended as new files. A partition is rewritten only for updates, deletes or compaction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlens.functions.sql import exprs, aliased_columns, struct
from marketlens.operators.frames import union_with_label
from marketlens.operators.joins import lookup_join
from marketlens.storage.compaction import compact
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import FolderStore, Table

DELETED_COLUMN = "deleted"
# A partition is compacted once it has more than this many excess files.
SPARE_FILES = 8


def matching(
    left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Perform a null-safe semi or anti join. `left` is not shuffled if `right` is materialized and small."""
    join_key = struct(*columns)
    return lookup_join(
        left.withColumns(exprs(_key=join_key)),
        right.select(*aliased_columns(_key=join_key)),
        ["_key"],
        how,
    ).drop("_key")


def exclude_deleted(changes: DataFrame) -> DataFrame:
    return (
        changes.filter(~col(DELETED_COLUMN))
        if DELETED_COLUMN in changes.columns
        else changes
    )


def read_existing_rows(
    store: FolderStore, table: Table, changes: DataFrame
) -> DataFrame:
    """Read the stored rows whose keys appear in `changes`, scanning only the affected partitions."""
    store.recover(table)
    return matching(
        store.read(table, table.within(table.partition_sizes(changes))),
        changes,
        table.key,
    )


def replace_rows(
    store: FolderStore, table: Table, old_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Replace `old_rows` with `new_rows`. `old_rows` must have been read from the table after `recover`."""
    signed_rows = union_with_label(
        "_gain", {-1: table.conform(old_rows), 1: table.conform(new_rows)}
    )
    net_changes = materialize(
        signed_rows.groupBy(*table.columns)
        .agg(*aliased_columns(_gain="sum(_gain)"))
        .filter("_gain != 0")
    )
    deletes, inserts = (
        net_changes.filter(predicate).drop("_gain")
        for predicate in ("_gain < 0", "_gain > 0")
    )
    rewrite_partitions = table.partition_sizes(deletes)
    inserts_with_partition = inserts.withColumns(exprs(**table.derived))
    if rewrite_partitions:
        unchanged = matching(
            store.read(table, table.within(rewrite_partitions)),
            deletes,
            table.columns,
            "left_anti",
        )
        store.rewrite(
            table,
            rewrite_partitions,
            unchanged.unionByName(
                table.conform(
                    inserts_with_partition.filter(table.within(rewrite_partitions))
                )
            ),
        )
    if append_partitions := table.partition_sizes(inserts).keys() - rewrite_partitions:
        store.append(
            table, inserts_with_partition.filter(table.within(append_partitions))
        )
        compact(
            store,
            table,
            partitions=table.within(append_partitions),
            spare_files=SPARE_FILES,
        )


def upsert(store: FolderStore, table: Table, changes: DataFrame) -> None:
    """Upsert one change per key into a partitioned table, deleting keys whose `deleted` column is true.

    A key must not change partition. `changes` is read several times and should be materialized or checkpointed.
    """
    if store.holds(table):
        replace_rows(
            store,
            table,
            read_existing_rows(store, table, changes),
            exclude_deleted(changes),
        )
    else:
        store.write(table, exclude_deleted(changes))
