"""Provenance manifests: for each bronze partition, one JSON line per file with its size and SHA-256.

Manifests are stored under `manifests/<dataset>/` with the same partition layout as the data, and form one table.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.sql import (
    call,
    case,
    exprs,
    literal,
    lookup,
    aliased_columns,
    is_in,
)
from marketlens.operators.frames import literal_rows
from marketlens.sources.landed import JSON_FORMAT, resolve_department_path
from marketlens.sources.schemas import EXPORTS, NATIONAL_LISTS, RAIL_DATASET
from marketlens.storage import files
from marketlens.storage.stores import partition_writer, distribute_small_partitions

MANIFEST_SCHEMA = "source string, file string, bytes bigint, sha256 string, folder_records bigint, landed_at timestamp"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
INTACT = "intact"


@dataclass(frozen=True)
class LandedDataset:
    """The partitions and manifests of one bronze dataset."""

    spark: SparkSession
    bronze: str
    name: str

    @property
    def root(self) -> str:
        return f"{self.bronze}/{self.name}"

    @property
    def levels(self) -> tuple[str, ...]:
        """The partition columns. A national reference list has a single partition."""
        return ("snapshot",) if self.name in NATIONAL_LISTS else ("year", "departement")

    @property
    def folder(self) -> str:
        """The formula of a row's folder, such as 'year=2024/departement=01'."""
        return call(
            "concat_ws",
            [
                "'/'",
                *(
                    f"'{column}=' || coalesce(string({column}), '')"
                    for column in self.levels
                ),
            ],
        )

    def write_manifests(self, row_counts: Mapping[str, int]) -> None:
        """Overwrite the manifests of the partitions in `row_counts`, which maps partition path to row count."""
        counts_expr = (
            f"from_json({literal(json.dumps(row_counts))}, 'map<string, bigint>')"
        )
        provenance = exprs(
            source=self._source,
            folder_records=f"{counts_expr}[{self.folder}]",
            landed_at="now()",
        )
        entries = (
            self.data_files()
            .drop("path")
            .filter(is_in(self.folder, row_counts))
            .withColumns(provenance)
        )
        partition_writer(
            distribute_small_partitions(entries, self.levels), self.levels
        ).options(**JSON_FORMAT).json(self._manifests)

    def manifests(self) -> DataFrame:
        if not files.exists(self.spark, self._manifests):
            return literal_rows(self.spark, [], self._with_levels(MANIFEST_SCHEMA))
        reader = self.spark.read.schema(self._with_levels(MANIFEST_SCHEMA)).options(
            **JSON_FORMAT, ignoreCorruptFiles=True
        )
        return reader.json(self._manifests).filter("file IS NOT NULL")

    def audit(self, hashed: bool = True) -> DataFrame:
        """Check each file against its manifest and return its `status`: intact, altered, missing or unlisted.

        If `hashed` is false, only sizes are compared and no file content is read. An unreadable file is
        reported as altered, and an unreadable manifest is treated as empty.
        """
        join_keys = ["folder", "file"]
        expected_df = self.manifests().select(
            *aliased_columns(folder=self.folder, listed="struct(bytes, sha256)"), "file"
        )
        actual_df = self.data_files().select(
            *aliased_columns(folder=self.folder), "file", "bytes"
        )
        is_altered = "bytes IS DISTINCT FROM listed.bytes"
        if hashed:
            checksums = self.data_files(ignoreCorruptFiles="true").select(
                *aliased_columns(folder=self.folder), "file", "sha256"
            )
            actual_df = actual_df.join(checksums, join_keys, "left")
            is_altered = "struct(bytes, sha256) != listed"
        status_cases = {
            "listed IS NULL": "'unlisted'",
            "bytes IS NULL": "'missing'",
            is_altered: "'altered'",
        }
        return expected_df.join(actual_df, join_keys, "full").select(
            *join_keys, *aliased_columns(status=case(status_cases, literal(INTACT)))
        )

    def whole_folders(self) -> set[str]:
        """Return the partitions whose file names and sizes exactly match their manifest."""
        if not files.exists(self.spark, self._manifests):
            return set()
        return {
            row.folder
            for row in summarise_findings(self.audit(hashed=False)).collect()
            if row.finding == INTACT
        }

    def data_files(self, **options: str) -> DataFrame:
        """List the data files with `path`, `file` and `bytes`. Executors read content only if `sha256` is used."""
        metadata_columns = aliased_columns(
            file="substring_index(path, '/', -1)",
            bytes="length",
            sha256="sha2(content, 256)",
        )
        return self._binary_files(options).select(
            "path", *metadata_columns, *self.levels
        )

    @property
    def _source(self) -> str:
        return literal(self.name)

    @property
    def _manifests(self) -> str:
        return f"{self.bronze}/manifests/{self.name}"

    def _with_levels(self, ddl: str) -> str:
        return ", ".join([ddl, *(f"{column} string" for column in self.levels)])

    def _binary_files(self, options: Mapping[str, str]) -> DataFrame:
        schema = self._with_levels(BINARY_FILE_SCHEMA)
        if not files.first_match(
            self.spark,
            "/".join([self.root, *(f"{column}=*" for column in self.levels)]),
        ):
            return literal_rows(self.spark, [], schema)
        input_path = resolve_department_path(self.spark, self.root)
        return self.spark.read.load(
            input_path, "binaryFile", schema, basePath=self.root, **options
        )


@dataclass(frozen=True)
class LandedExports(LandedDataset):
    """The railway exports. Each is a single file, treated as a partition with its own manifest."""

    name: str = RAIL_DATASET

    @property
    def levels(self) -> tuple[str, ...]:
        return ("export",)

    @property
    def _source(self) -> str:
        return lookup("export", {export.name: export.dataset for export in EXPORTS})

    def _binary_files(self, options: Mapping[str, str]) -> DataFrame:
        if not files.first_match(self.spark, export_glob := f"{self.root}/*.json"):
            return literal_rows(self.spark, [], self._with_levels(BINARY_FILE_SCHEMA))
        files_df = self.spark.read.load(export_glob, "binaryFile", **options)
        return files_df.withColumns(
            exprs(export="regexp_extract(path, '([^/]*)[.]json$')")
        )


def get_landed_dataset(
    spark: SparkSession, bronze_path: str, name: str
) -> LandedDataset:
    return (
        LandedExports(spark, bronze_path)
        if name == RAIL_DATASET
        else LandedDataset(spark, bronze_path, name)
    )


def summarise_findings(audit_df: DataFrame) -> DataFrame:
    """Return the most severe audit `finding` for each partition (`folder`)."""
    finding_cases = {
        "every(status = 'unlisted')": "'no_manifest'",
        "any(status = 'missing')": "'missing_file'",
        "any(status = 'unlisted')": "'unlisted_file'",
        "any(status = 'altered')": "'altered'",
    }
    return audit_df.groupBy("folder").agg(
        *aliased_columns(finding=case(finding_cases, literal(INTACT)))
    )
