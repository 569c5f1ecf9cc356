"""A single interface for reading raw inputs, regardless of storage format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.operators.frames import literal_rows
from marketlens.sources import landed
from marketlens.sources.schemas import (
    CUBES,
    RAW_TABLES,
    SALES_DATASET,
    STATION_EXPORT,
    TRAFFIC_EXPORT,
    Cube,
    Export,
)
from marketlens.storage import files
from marketlens.storage.lake import Lake

# Official French region codes and names, used as a fallback when the input folder has no region list.
REGIONS = {
    "01": "Guadeloupe",
    "02": "Martinique",
    "03": "Guyane",
    "04": "La Réunion",
    "06": "Mayotte",
    "11": "Île-de-France",
    "24": "Centre-Val de Loire",
    "27": "Bourgogne-Franche-Comté",
    "28": "Normandie",
    "32": "Hauts-de-France",
    "44": "Grand Est",
    "52": "Pays de la Loire",
    "53": "Bretagne",
    "75": "Nouvelle-Aquitaine",
    "76": "Occitanie",
    "84": "Auvergne-Rhône-Alpes",
    "93": "Provence-Alpes-Côte d'Azur",
    "94": "Corse",
}


@dataclass(frozen=True)
class RawSource:
    """Reader for the raw inputs under a folder.

    Each input is read from the Parquet table `<name>.parquet` if it exists, and otherwise from
    the landed files under `bronze/`. The folder can thus be a set of tables or the root of a lake.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_TABLES[name]).parquet(self.table_path(name))

    def table_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has_table(self, name: str) -> bool:
        return files.exists(self.spark, self.table_path(name))

    def transactions(self) -> DataFrame:
        if self._is_landed("mutations", SALES_DATASET):
            return landed.read_transactions(self.spark, self._bronze)
        return self.table("mutations")

    def documents(self, cube: Cube) -> DataFrame:
        if self._is_landed(cube.table, cube.dataset):
            return landed.read_documents(self.spark, self._bronze, cube)
        return self.spark.read.schema(cube.ddl).parquet(self.table_path(cube.table))

    def found_schemas(self, cube: Cube) -> list[StructType]:
        """Return the merged schema of a cube's files per format, for comparison with the declared schema."""
        if self._is_landed(cube.table, cube.dataset):
            return landed.infer_schemas(self.spark, self._bronze, cube)
        return [
            self.spark.read.parquet(
                self.table_path(cube.table), mergeSchema=True
            ).schema
        ]

    def stations(self) -> DataFrame:
        return self._exported(STATION_EXPORT)

    def station_traffic(self) -> DataFrame:
        return self._exported(TRAFFIC_EXPORT)

    def communes(self) -> DataFrame:
        """Return the official list of communes and districts, or an empty DataFrame if it is missing."""
        return self._national_list("communes", default=[])

    def region_labels(self) -> DataFrame:
        labels = [
            {"code_region": code, "region_name": name} for code, name in REGIONS.items()
        ]
        return self._national_list("region_labels", default=labels)

    def quality_reports(self) -> DataFrame:
        """Read past data quality reports from their table, falling back to those saved by the lake's quality gates."""
        reports_glob = f"{Lake(self.spark, self.folder).reports}/*"
        if not self.has_table("quality_reports") and files.count_matches(
            self.spark, reports_glob
        ):
            return self.spark.read.schema(RAW_TABLES["quality_reports"]).json(
                reports_glob
            )
        return self.table("quality_reports")

    def expiring(self) -> dict[str, DataFrame]:
        """Return the inputs that accumulate over time, keyed by table name."""
        documents = {cube.table: self.documents(cube) for cube in CUBES}
        return {
            "mutations": self.transactions(),
            **documents,
            "quality_reports": self.quality_reports(),
        }

    @property
    def _bronze(self) -> str:
        return Lake(self.spark, self.folder).bronze

    def _is_landed(self, table: str, dataset: str) -> bool:
        return not self.has_table(table) and files.exists(
            self.spark, f"{self._bronze}/{dataset}"
        )

    def _exported(self, export: Export) -> DataFrame:
        if self._is_landed(export.table, export.object_key):
            return landed.read_export(self.spark, self._bronze, export).selectExpr(
                "inline(records)"
            )
        return self._national_list(export.table)

    def _national_list(
        self, table: str, default: list[dict] | None = None
    ) -> DataFrame:
        if self._is_landed(table, table):
            return landed.read_list(
                self.spark, f"{self._bronze}/{table}", RAW_TABLES[table]
            )
        if default is not None and not self.has_table(table):
            return literal_rows(self.spark, default, RAW_TABLES[table])
        return self.table(table)
