"""Scheduled jobs that clean the raw inputs, rebuild serving tables from the stored results and run quality gates."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from operator import getitem

from marketlens import catalog
from marketlens.plans.cleaning import clean
from marketlens.plans.publishing import publish
from marketlens.plans.scope import FULL_SCOPE, Scope
from marketlens.plans.tables import Tables
from marketlens.quality.gate import run_gate
from marketlens.quality.packs import load_pack
from marketlens.session import run_concurrently
from marketlens.sources.raw import RawSource
from marketlens.storage.lake import Lake
from marketlens.storage.progress import Progress
from marketlens.storage.stores import Table


@dataclass(frozen=True)
class RefreshJob:
    """A job's tables and quality gates. `borrowed` tables are owned by another job and only written if missing."""

    name: str
    cleaned: tuple[Table, ...]
    served: tuple[Table, ...]
    gates: tuple[str, ...]
    borrowed: tuple[Table, ...] = ()


HOUSING = RefreshJob(
    "housing",
    cleaned=(catalog.SALES, catalog.POPULATION, catalog.AGE_SEX, catalog.INCOME),
    served=(
        catalog.CITY_METRICS,
        catalog.DISTRICT_METRICS,
        catalog.PRICE_TREND,
        catalog.PRICE_BY_TYPE,
        catalog.AGE_PROFILE,
    ),
    gates=("sales", "market", "demographics"),
)
MOBILITY = RefreshJob(
    "mobility",
    cleaned=(catalog.STATIONS,),
    served=(catalog.CITY_STATIONS, catalog.TRANSPORT),
    gates=("mobility",),
    borrowed=(catalog.SALES,),
)
AMENITIES = RefreshJob(
    "amenities",
    cleaned=(catalog.FACILITIES,),
    served=(catalog.SERVICES,),
    gates=("services",),
)
REFRESH_JOBS = {job.name: job for job in (HOUSING, MOBILITY, AMENITIES)}


@dataclass(frozen=True)
class TableStatus:
    """The status of a table after a run. The last three fields are None if it has no quality gate."""

    table_name: str
    nb_rows: int
    critical_failures: int | None = None
    warnings: int | None = None
    gate_passed: bool | None = None


def refresh(
    job: RefreshJob,
    raw: RawSource,
    lake: Lake,
    scope: Scope = FULL_SCOPE,
    start_over: bool = False,
) -> list[TableStatus]:
    """Run a refresh job, resuming this scope's last run if it is incomplete and `start_over` is not set.

    Within the scope, the result matches a full rebuild. Tables in the same layer are written concurrently.
    Quality gate failures are reported, not raised.
    """
    run_progress = lake.progress(f"{job.name}/{scope.label}")
    if start_over:
        run_progress.finish(str(run_progress.nb_finished() + 1), "abandoned")
    run_id = str(run_progress.nb_finished() + 1)
    step_progress = Progress(lake.spark, f"{run_progress.folder}/{run_id}")
    lake_tables = Tables(raw, lake)

    def run_stage[T](
        stage_name: str, tables: tuple[Table, ...], process_table: Callable[[Table], T]
    ) -> list[T]:
        steps = [
            partial(
                step_progress.once,
                f"{stage_name}-{table.name}",
                partial(process_table, table),
            )
            for table in tables
        ]
        return run_concurrently(lake.spark, steps)

    def clean_table(table: Table) -> dict:
        return asdict(
            clean(
                table,
                raw,
                lake,
                FULL_SCOPE if table in job.borrowed else scope,
                prune=True,
            )
        )

    packs_by_table = {pack.table: pack for pack in map(load_pack, job.gates)}

    def check_table(table: Table) -> dict:
        if table.name not in packs_by_table:
            return asdict(TableStatus(table.name, lake_tables[table].count()))
        report = run_gate(packs_by_table[table.name], lake_tables[table], lake)
        gate_result = report.critical_failures, report.warnings, report.passed
        return asdict(TableStatus(table.name, report.total_rows, *gate_result))

    run_stage(
        "clean",
        tuple(table for table in job.borrowed if not lake.holds(table)) + job.cleaned,
        clean_table,
    )
    # Partition discovery is slow, so open each cleaned table once and share it among its readers.
    run_concurrently(
        lake.spark,
        [partial(getitem, lake_tables, table) for table in job.borrowed + job.cleaned],
    )
    run_stage("publish", job.served, lambda table: publish(table, lake_tables, lake))
    statuses = run_stage("check", job.borrowed + job.cleaned + job.served, check_table)
    run_progress.finish(run_id, statuses)
    return [TableStatus(**status) for status in statuses]
