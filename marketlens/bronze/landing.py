"""Ingest raw data unchanged into bronze, partitioned by year and department, with a manifest per partition.

A partition is complete only while it matches its provenance manifest, which is written last. The
next run therefore overwrites any partitions left by an interrupted write. Only per-partition row
counts are collected to the driver, and the partition count is bounded by years times departments.
"""

from collections.abc import Mapping, Set
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, StructType

from marketlens.bronze.manifests import LandedDataset
from marketlens.functions.parsing import finite_or_null
from marketlens.functions.sql import aliased_columns, is_in, only_if, struct
from marketlens.operators.frames import literal_rows
from marketlens.sources.landed import CSV_FORMAT, JSON_FORMAT
from marketlens.sources.schemas import TRANSACTION_COLUMNS, Export
from marketlens.storage import files
from marketlens.storage.scratch import ManagedFolder, materialize
from marketlens.storage.stores import (
    PartitionRowCounter,
    rebalance_by_partition,
    partition_writer,
)

FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "TWO"}
# A single task hashes each file, and also reads it if compressed, so split large partitions into several files.
TRANSACTION_WRITE_OPTIONS = {
    **CSV_FORMAT,
    **FAST_GZIP,
    "emptyValue": "",
    "maxRecordsPerFile": "250000",
}
DOCUMENT_WRITE_OPTIONS = {**JSON_FORMAT, **FAST_GZIP, "maxRecordsPerFile": "250"}


@dataclass(frozen=True)
class PartitionFilter:
    """The folders to write, such as 'year=2024/departement=01': `only` some, or else all that aren't `kept`."""

    kept: Set[str] = frozenset()
    only: Set[str] | None = None

    def __call__(self, folder: str) -> bool:
        return folder not in self.kept if self.only is None else folder in self.only


@dataclass(frozen=True)
class LandingReport:
    """Counts of the partitions requested, written and skipped in one run."""

    dataset: str
    requested: int
    landed: int
    skipped: int


def land_transactions(
    transactions: DataFrame, target: LandedDataset, partition_filter: PartitionFilter
) -> LandingReport:
    """Write raw transactions as gzip CSV, partitioned by the year and department of their source file."""
    df = transactions.selectExpr(
        *TRANSACTION_COLUMNS, "file_year AS year", "file_departement AS departement"
    )
    return _land(df, target, "csv", TRANSACTION_WRITE_OPTIONS, partition_filter)


def land_documents(
    documents: DataFrame, target: LandedDataset, partition_filter: PartitionFilter
) -> LandingReport:
    """Write a cube's documents as gzip JSON Lines, partitioned by vintage and department."""
    return _land(documents, target, "json", DOCUMENT_WRITE_OPTIONS, partition_filter)


def land_list(
    records: DataFrame, target: LandedDataset, partition_filter: PartitionFilter
) -> LandingReport:
    """Write a national reference list, such as the communes, as JSON Lines."""
    return _land(
        records.selectExpr("*", "'current' AS snapshot"),
        target,
        "json",
        JSON_FORMAT,
        partition_filter,
    )


def land_exports(
    export_dfs: Mapping[Export, DataFrame],
    target: LandedDataset,
    partition_filter: PartitionFilter,
) -> LandingReport:
    """Write each railway export as a single JSON document, matching its published format."""
    row_counts = {}
    for export, df in export_dfs.items():
        if partition_filter(partition := f"export={export.name}"):
            _write_document(df, export.dataset, f"{target.bronze}/{export.object_key}")
            row_counts[partition] = df.count()
    if row_counts:
        target.write_manifests(row_counts)
    return LandingReport(
        target.name, len(export_dfs), len(row_counts), len(export_dfs) - len(row_counts)
    )


def _land(
    df: DataFrame,
    target: LandedDataset,
    file_format: str,
    options: Mapping[str, str],
    partition_filter: PartitionFilter,
) -> LandingReport:
    pending = partition_filter.only
    skipped = partition_filter.kept
    row_counts = {}
    if pending is None and skipped:
        # A rerun often has nothing left to write; scanning only the partition columns is enough to check.
        requested = {
            row[0]
            for row in df.select(*target.levels)
            .distinct()
            .selectExpr(target.folder)
            .collect()
        }
        pending = requested - skipped
        skipped = requested & skipped
    pending_df = (
        df if pending is None else df.filter(is_in(target.folder, sorted(pending)))
    )
    # Even an empty write creates the dataset directory, which would make the dataset look already ingested.
    if (pending is None or pending) and (
        files.exists(target.spark, target.root) or not pending_df.isEmpty()
    ):
        row_counter = PartitionRowCounter(
            rebalance_by_partition(pending_df, target.levels), target.folder
        )
        partition_writer(row_counter.rows, target.levels).save(
            target.root, file_format, **options
        )
        row_counts = row_counter.totals()
    if row_counts:
        target.write_manifests(row_counts)
    return LandingReport(
        target.name, len(row_counts) + len(skipped), len(row_counts), len(skipped)
    )


def _nullify_non_finite(value: str, data_type: DataType) -> str:
    """Return an expression that replaces NaN and infinite doubles with null, recursing into structs."""
    if isinstance(data_type, StructType):
        fields = {
            field.name: _nullify_non_finite(f"{value}.{field.name}", field.dataType)
            for field in data_type
        }
        return only_if(f"{value} IS NOT NULL", struct(**fields))
    return finite_or_null(value) if isinstance(data_type, DoubleType) else value


def _write_document(df: DataFrame, dataset: str, path: str) -> None:
    """Write `{"dataset": ..., "records": [...]}` with one record per line.

    Records are serialised and sorted in parallel. A single output file requires a single task, which only streams
    the sorted partitions to a staging directory next to the target.
    """
    spark = df.sparkSession
    record_expr = _nullify_non_finite("record", df.schema)
    records = df.selectExpr("struct(*) AS record").select(
        *aliased_columns(
            part="1", line=f"to_json({record_expr}, map('ignoreNullFields', 'false'))"
        )
    )
    envelope = [
        {"part": 0, "line": f'{{"dataset": "{dataset}", "records": ['},
        {"part": 2, "line": "]}"},
    ]
    lines = materialize(
        literal_rows(spark, envelope, "part int, line string")
        .union(records)
        .orderBy("part", "line")
    )
    numbered_lines = lines.coalesce(1).selectExpr(
        "*", "monotonically_increasing_id() AS number"
    )
    document = numbered_lines.selectExpr("if(part = 1 AND number > 1, ',', '') || line")
    staging_dir = ManagedFolder(spark, path.rpartition("/")[0], ".draft")
    try:
        document.write.option("maxRecordsPerFile", 0).text(f"{staging_dir.path}/lines")
        files.replace(
            spark, files.first_match(spark, f"{staging_dir.path}/lines/part-*"), path
        )
    finally:
        staging_dir.remove()
