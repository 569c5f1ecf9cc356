"""Jobs that land source deliveries in the bronze layer, audit them and track missing objects."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from marketlens.bronze import requests
from marketlens.bronze.landing import (
    LandingReport,
    PartitionFilter,
    land_documents,
    land_exports,
    land_list,
    land_transactions,
)
from marketlens.bronze.manifests import INTACT, summarise_findings, get_landed_dataset
from marketlens.functions.sql import exprs, literal
from marketlens.operators.frames import union_with_label
from marketlens.plans.scope import FULL_SCOPE, Scope
from marketlens.session import run_concurrently
from marketlens.sources.raw import RawSource
from marketlens.sources.schemas import (
    CUBES,
    EXPORTS,
    NATIONAL_LISTS,
    RAIL_DATASET,
    SALES_DATASET,
    STATION_EXPORT,
)
from marketlens.storage.lake import Lake
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import Table

CUBE_BY_DATASET = {cube.dataset: cube for cube in CUBES}
# Maps each dataset to its raw source table.
DATASETS = {
    SALES_DATASET: "mutations",
    **{cube.dataset: cube.table for cube in CUBES},
    RAIL_DATASET: STATION_EXPORT.table,
    **{name: name for name in NATIONAL_LISTS},
}
FAULTY_FILES = Table(
    "faulty_landed_files",
    "folder string, file string, status string",
    key=("folder", "file"),
)


def available_datasets(raw: RawSource) -> list[str]:
    """Return the datasets whose raw table exists in the source."""
    available = [dataset for dataset, table in DATASETS.items() if raw.has_table(table)]
    if not available:
        raise FileNotFoundError(f"{raw.folder} holds no raw table")
    return available


def land(
    dataset: str,
    raw: RawSource,
    lake: Lake,
    scope: Scope = FULL_SCOPE,
    overwrite: bool = False,
) -> LandingReport:
    """Land the deliveries in scope. Partitions that are already landed are skipped unless `overwrite` is set."""
    landed_partitions = (
        set()
        if overwrite
        else get_landed_dataset(lake.spark, lake.bronze, dataset).whole_folders()
    )
    return _land_dataset(
        dataset, raw, lake, scope, PartitionFilter(kept=landed_partitions)
    )


def _land_dataset(
    dataset: str, raw: RawSource, lake: Lake, scope: Scope, wanted: PartitionFilter
) -> LandingReport:
    target = get_landed_dataset(lake.spark, lake.bronze, dataset)
    if dataset in NATIONAL_LISTS:
        return land_list(raw.table(dataset), target, wanted)
    if dataset == RAIL_DATASET:
        return land_exports(
            {export: raw.table(export.table) for export in EXPORTS}, target, wanted
        )
    if dataset == SALES_DATASET:
        transactions = raw.transactions().filter(
            scope.covers_year("file_year") & scope.covers_department("file_departement")
        )
        return land_transactions(transactions, target, wanted)
    cube = CUBE_BY_DATASET[dataset]
    in_scope = scope.for_cube(cube).covers_year("year") & scope.covers_department(
        "departement"
    )
    return land_documents(raw.documents(cube).filter(in_scope), target, wanted)


def audit(lake: Lake, datasets: Sequence[str] = tuple(DATASETS)) -> DataFrame:
    """Verify every landed file's size and SHA-256 against its manifest and return each partition's `finding`.

    The bronze layer is not modified. Files that fail verification are reported in the lake's audit store.
    """
    audits = run_concurrently(
        lake.spark,
        [get_landed_dataset(lake.spark, lake.bronze, name).audit for name in datasets],
    )
    combined_audits = union_with_label("dataset", dict(zip(datasets, audits)))
    file_statuses = materialize(
        combined_audits.withColumns(exprs(folder="dataset || '/' || folder"))
    )
    lake.audit.write(FAULTY_FILES, file_statuses.filter(f"status != {literal(INTACT)}"))
    return summarise_findings(file_statuses)


def repair(findings: DataFrame, raw: RawSource, lake: Lake) -> list[LandingReport]:
    """Re-land from the raw tables only the partitions that the audit `findings` flag as damaged.

    Intact partitions are reported as skipped.
    """
    intact = defaultdict(set)
    damaged = defaultdict(set)
    for row in findings.collect():
        dataset, _, folder = row.folder.partition("/")
        (intact if row.finding == INTACT else damaged)[dataset].add(folder)
    if missing_tables := sorted(
        DATASETS[dataset] for dataset in damaged if not raw.has_table(DATASETS[dataset])
    ):
        raise FileNotFoundError(
            f"{raw.folder} lacks the tables to repair from: {', '.join(missing_tables)}"
        )
    jobs = (
        partial(
            _land_dataset,
            name,
            raw,
            lake,
            FULL_SCOPE,
            PartitionFilter(intact[name], only=damaged[name]),
        )
        for name in damaged
    )
    return run_concurrently(lake.spark, jobs)


def reconcile_requests(raw: RawSource, lake: Lake) -> DataFrame:
    """Record the requested objects that have not landed yet. Returns the totals per source and vintage."""
    object_totals = materialize(
        requests.object_totals(
            requests.classify_requests(raw.table("landing_requests"))
        )
    )
    lake.audit.write(
        requests.MISSING_OBJECTS, requests.find_missing_objects(object_totals)
    )
    return requests.summary(object_totals)
