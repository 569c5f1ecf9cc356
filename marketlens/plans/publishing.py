"""Jobs that write the serving (gold) tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from marketlens import catalog
from marketlens.gold import constraints
from marketlens.operators.frames import union_all
from marketlens.plans.tables import Tables
from marketlens.session import run_concurrently
from marketlens.storage.database import DatabaseStore, Store
from marketlens.storage.lake import Lake
from marketlens.storage.merges import matching, exclude_deleted, upsert
from marketlens.storage.stores import Table

log = logging.getLogger(__name__)


def overwrite_serving_table(table: Table, df: DataFrame, lake: Lake) -> int:
    """Overwrite a serving table. For a database target, rows that violate its constraints are quarantined."""
    if isinstance(lake.gold, DatabaseStore):
        return _load_with_constraints(
            df, constraints.CONSTRAINTS[table.name], lake.gold, lake
        ).loaded
    return lake.write(table, df)


def merge_served(table: Table, changes: DataFrame, lake: Lake) -> None:
    """Upsert materialized changes, one per key, into a serving table, deleting keys whose `deleted` flag is true.

    In the lake, only the affected years are rewritten. A database table is fully reloaded, which is atomic.
    """
    if not isinstance(lake.gold, DatabaseStore):
        upsert(lake.gold, table, changes)
    elif not changes.isEmpty():
        unchanged = matching(lake.read(table), changes, table.key, "left_anti")
        overwrite_serving_table(
            table, unchanged.unionByName(table.conform(exclude_deleted(changes))), lake
        )


def publish(table: Table, tables: Tables, lake: Lake) -> int:
    """Rebuild and overwrite a serving table. Returns the number of rows written."""
    nb_written = overwrite_serving_table(table, tables.build(table), lake)
    log.info("%s: wrote %d rows", table.name, nb_written)
    return nb_written


def _load_with_constraints(
    df: DataFrame, table_constraints: constraints.Constraints, target: Store, lake: Lake
) -> constraints.LoadReport:
    report = constraints.load(df, table_constraints, target, lake.audit)
    log.info(
        "%s: loaded %d rows, rejected %d",
        table_constraints.loaded.name,
        report.loaded,
        report.rejected,
    )
    return report


def load_for_application(
    tables: Tables,
    target: Store,
    lake: Lake,
    tables_to_load: Sequence[Table] = catalog.GOLD_TABLES,
    name_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load serving tables into `target` with the application's names and constraints, and return their control totals.

    `name_overrides` replaces a table's default schema-qualified name. Rejected rows are quarantined in the lake.
    If a load fails, that table keeps its existing rows and the others are loaded before the error is raised.
    """

    def load_table(table: Table) -> DataFrame:
        table_constraints = constraints.CONSTRAINTS[table.name].published_as(
            (name_overrides or {}).get(table.name)
        )
        _load_with_constraints(tables[table], table_constraints, target, lake)
        return constraints.control_totals(table_constraints, target, lake.audit)

    return union_all(
        run_concurrently(
            lake.spark, [partial(load_table, table) for table in tables_to_load]
        )
    )
