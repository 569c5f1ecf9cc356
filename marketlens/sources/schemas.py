"""Explicit schemas for the raw inputs. Jobs use these instead of schema inference."""

from dataclasses import dataclass, replace
from typing import Self

SALES_DATASET, RAIL_DATASET = "dvf", "sncf"
# Reference inputs delivered as a single national list.
NATIONAL_LISTS = ("communes", "region_labels")

# Transaction file columns, all read as strings.
TRANSACTION_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_numero",
    "adresse_nom_voie",
    "code_commune",
    "nom_commune",
    "code_departement",
    "id_parcelle",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "nature_culture",
    "surface_terrain",
    "longitude",
    "latitude",
)
DELIVERY_DDL = "doc_id bigint, dataset string, year bigint, departement string, ingested_at timestamp"
COMMUNE_DDL = "code string, nom string, code_departement string, code_region string"
PUBLISHED_COMMUNE_DDL = (
    "code string, nom string, codeDepartement string, codeRegion string"
)
# The nested field holding an observation's value, and the dimensions that duplicate other information.
MEASURE_FIELD = "measures.obs_value_niveau.value"
REDUNDANT_DIMENSIONS = ("rp_measure", "facility_sdom", "time_period")
CHECK_DDL = "name string, type string, severity string, passed boolean, observed double, threshold double, detail string"


@dataclass(frozen=True)
class Cube:
    """A statistical source, delivered as documents that list observations by their dimensions."""

    table: str
    dataset: str
    file_name: str
    latest_vintage: int
    dimensions: tuple[str, ...]
    lists_communes: bool = True

    def vintage(self, year: int) -> int:
        """Return the vintage for a year, capped at the latest one because statistics are published with a lag."""
        return min(year, self.latest_vintage)

    @property
    def slim(self) -> Self:
        """The cube without its redundant dimensions. Spark doesn't prune the nested fields of an exploded array."""
        return replace(
            self,
            dimensions=tuple(
                name for name in self.dimensions if name not in REDUNDANT_DIMENSIONS
            ),
        )

    @property
    def ddl(self) -> str:
        return f"{DELIVERY_DDL}, {self.content()}"

    def content(self, published: bool = False) -> str:
        """Return the nested columns' DDL, with the publisher's uppercase and camelCase field names if `published`."""
        convert_case = str.upper if published else str.lower
        dimensions = ", ".join(
            f"{convert_case(name)} string" for name in self.dimensions
        )
        measures = f"{convert_case('obs_value_niveau')} struct<value double>"
        observations = f"observations array<struct<dimensions struct<{dimensions}>, measures struct<{measures}>>>"
        communes = f"communes array<struct<{PUBLISHED_COMMUNE_DDL if published else COMMUNE_DDL}>>"
        return f"{communes}, {observations}" if self.lists_communes else observations


CENSUS_CUBE = Cube(
    table="population_docs",
    dataset="insee",
    file_name="population.json",
    latest_vintage=2022,
    dimensions=("geo", "sex", "age", "rp_measure", "time_period"),
)
INCOME_CUBE = Cube(
    table="income_docs",
    dataset="filosofi",
    file_name="filosofi.json",
    latest_vintage=2023,
    dimensions=("geo", "filosofi_measure", "unit_measure", "time_period"),
)
FACILITY_CUBE = Cube(
    table="facility_docs",
    dataset="bpe",
    file_name="bpe.json",
    latest_vintage=2024,
    dimensions=("geo", "facility_dom", "facility_sdom", "facility_type", "time_period"),
    lists_communes=False,
)
CUBES = (CENSUS_CUBE, INCOME_CUBE, FACILITY_CUBE)


@dataclass(frozen=True)
class Export:
    """An SNCF export, published as a single JSON document with a `dataset` name and a `records` array."""

    table: str
    name: str
    dataset: str

    @property
    def object_key(self) -> str:
        return f"{RAIL_DATASET}/{self.name}.json"


STATION_EXPORT = Export("stations", "gares", "gares-de-voyageurs")
TRAFFIC_EXPORT = Export("station_traffic", "frequentation", "frequentation-gares")
EXPORTS = (STATION_EXPORT, TRAFFIC_EXPORT)

RAW_TABLES = {
    "mutations": ", ".join(f"{name} string" for name in TRANSACTION_COLUMNS)
    + ", file_year int, file_departement string, ingested_at timestamp",
    **{cube.table: cube.ddl for cube in CUBES},
    "communes": COMMUNE_DDL,
    "region_labels": "code_region string, region_name string",
    "stations": "codes_uic string, nom string, codeinsee string, segment_drg string, "
    "position_geographique struct<lon double, lat double>",
    "station_traffic": "code_uic_complet string, nom_gare string, total_voyageurs_2024 bigint, "
    "total_voyageurs_2023 bigint, total_voyageurs_2022 bigint",
    "buyer_profiles": "buyer_id bigint, budget_total double, surface double, desserte_min string, "
    "distance_gare_max double, equipement_min string, weight_budget int, weight_transport int, "
    "weight_services int, weight_jeune int",
    "landing_requests": "request_id bigint, dataset string, year int, departement string, force_reload boolean, "
    "requested_at timestamp, http_status int, size_bytes bigint, sha256 string",
    "quality_reports": "report_id bigint, dataset string, checked_at timestamp, total_rows bigint, "
    f"checks array<struct<{CHECK_DDL}>>",
}
