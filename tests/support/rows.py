"""Test data builders. Each row builder returns a valid row; tests override only the relevant fields."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.catalog import CITY_METRICS
from marketlens.sources.schemas import RAW_TABLES

PROFILE_DDL = (
    f"{CITY_METRICS.ddl}, nb_gares bigint, distance_gare_km double, gare_proche_nom string, desserte_class string, "
    "niveau_equipement string, nb_total_equipements bigint, nb_sante bigint, nb_commerces bigint, "
    "nb_enseignement bigint, nb_supermarche bigint, pct_moins25 double, pct_25_64 double, pct_65plus double"
)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def _to_arrow_table(ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(ddl, rows))


def make_raw_df(spark: SparkSession, table: str, rows) -> DataFrame:
    return frame(spark, RAW_TABLES[table], rows)


def write_rows(path: Path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(RAW_TABLES[table], rows), path)


def write_tables(folder: Path, **tables) -> Path:
    for name in RAW_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def evaluate_expression(
    spark: SparkSession, expression: str, ddl: str, inputs: list
) -> list:
    """Evaluate a SQL expression for each input. Pass multi-column inputs as tuples."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in frame(spark, ddl, rows).selectExpr(expression).collect()]


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each non-hidden file, to verify that a job did not rewrite it."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("[!.]*")
        if path.is_file()
    }


def make_sale(id_mutation: str, **overrides) -> dict:
    return {
        "id_mutation": id_mutation,
        "date_mutation": "2024-03-15",
        "nature_mutation": "Vente",
        "valeur_fonciere": "200000",
        "code_commune": "01053",
        "nom_commune": "Bourg",
        "code_departement": "01",
        "id_parcelle": f"P{id_mutation}",
        "type_local": "Maison",
        "surface_reelle_bati": "100",
        "nombre_pieces_principales": "4",
        "longitude": "5.2",
        "latitude": "46.2",
        "file_year": 2024,
        "file_departement": "01",
        "ingested_at": at("2024-04-01"),
        **overrides,
    }


def make_observation(geo: str | None, value: float | None, **dimensions) -> dict:
    return {
        "dimensions": {"geo": geo, **dimensions},
        "measures": {"obs_value_niveau": {"value": value}},
    }


def make_population_observation(
    code: str, value: float | None, sex: str = "_T", age: str = "_T"
) -> dict:
    return make_observation(f"2025-COM-{code}", value, sex=sex, age=age)


def make_facility_observation(
    code: str, facility_type: str, value: float | None
) -> dict:
    return make_observation(
        f"2025-COM-{code}",
        value,
        facility_dom=facility_type[0],
        facility_type=facility_type,
    )


def make_document(doc_id: int, *observations, **overrides) -> dict:
    return {
        "doc_id": doc_id,
        "dataset": "cube",
        "year": 2022,
        "departement": "01",
        "ingested_at": at("2025-01-01"),
        "observations": list(observations),
        **overrides,
    }


def make_commune(
    code: str | None,
    nom: str | None = "Bourg",
    department: str | None = "01",
    region: str | None = "84",
):
    return {
        "code": code,
        "nom": nom,
        "code_departement": department,
        "code_region": region,
    }


def make_station(
    codes_uic: str | None,
    lon: float | None = 5.2,
    lat: float | None = 46.2,
    **overrides,
) -> dict:
    position = {"lon": lon, "lat": lat}
    defaults = {
        "nom": f"Gare {codes_uic}",
        "codeinsee": "01053",
        "segment_drg": "C",
        "position_geographique": position,
    }
    return {"codes_uic": codes_uic, **defaults, **overrides}
