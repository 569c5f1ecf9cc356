"""Queries on the raw (bronze) layer: landing, reconciliation and profiling."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.bronze import inspection, requests
from marketlens.operators.frames import union_all
from marketlens.plans.landing import reconcile_requests, land
from marketlens.quality import retention
from marketlens.session import run_concurrently
from marketlens.sources.landed import read_documents, read_export, read_transactions
from marketlens.sources.raw import RawSource
from marketlens.sources.schemas import CUBES, EXPORTS, RAIL_DATASET, SALES_DATASET
from marketlens.storage.lake import Lake
from marketlens.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

SWEEP_TIME = datetime(2026, 7, 1, tzinfo=UTC)


def sales_bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the transactions as gzip CSV with manifests, and read back control totals per folder."""
    lake = Lake.scratch(spark)
    land(SALES_DATASET, RawSource(spark, folder), lake)
    return inspection.transaction_control_totals(read_transactions(spark, lake.bronze))


def cube_bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the documents of the three cubes as JSON with manifests, and read back control totals per folder."""
    raw = RawSource(spark, folder)
    lake = Lake.scratch(spark)
    run_concurrently(spark, [partial(land, cube.dataset, raw, lake) for cube in CUBES])
    return union_all(
        inspection.document_control_totals(
            read_documents(spark, lake.bronze, cube.slim), cube
        )
        for cube in CUBES
    )


def stations_bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land stations and their traffic as two JSON exports with manifests, and read back control totals per export."""
    lake = Lake.scratch(spark)
    land(RAIL_DATASET, RawSource(spark, folder), lake)
    return inspection.export_control_totals(
        {export: read_export(spark, lake.bronze, export) for export in EXPORTS}
    )


def landing_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every fetch request with its object key and outcome: landed, skipped or failed."""
    return requests.classify_requests(
        RawSource(spark, folder).table("landing_requests")
    ).drop("requested_at", "size_bytes")


def landing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise request outcomes, objects and stored bytes per source and vintage, and list pending landings."""
    return reconcile_requests(RawSource(spark, folder), Lake.scratch(spark))


def raw_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the transaction files: null, empty and distinct counts, min/max values and lengths."""
    return inspection.profile_text(
        RawSource(spark, folder).transactions().drop("file_departement")
    )


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of transactions and parcels per source file, per year and overall."""
    return inspection.estimate_distinct_keys(RawSource(spark, folder).transactions())


def cube_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Count observations and usable values per cube, vintage and geographic level, and log the detected schemas."""
    raw = RawSource(spark, folder)
    detected_schemas = run_concurrently(
        spark, [partial(raw.found_schemas, cube) for cube in CUBES]
    )
    for cube, schemas in zip(CUBES, detected_schemas):
        log.info(
            "%s holds %s",
            cube.table,
            " and ".join(schema.simpleString() for schema in schemas),
        )
    return inspection.inspect_cubes(
        {cube.table: raw.documents(cube.slim) for cube in CUBES}
    )


def retention_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rows retained by the standard policy as of 1 July 2026, and return retained and expired counts per table."""
    tables = RawSource(spark, folder).expiring()
    return retention.sweep(
        tables,
        retention.STANDARD_POLICY,
        SWEEP_TIME,
        create_scratch_folder(spark, "retained"),
    )
