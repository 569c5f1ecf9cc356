"""Data profiling and control totals for raw data, before any cleaning."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketlens.functions.codes import geo_level
from marketlens.functions.parsing import blank_to_null, finite_or_null, is_finite
from marketlens.functions.sql import call, identifier, literal, aliased_columns
from marketlens.operators.frames import union_with_label, literal_rows
from marketlens.sources.schemas import (
    MEASURE_FIELD,
    RAW_TABLES,
    SALES_DATASET,
    STATION_EXPORT,
    TRAFFIC_EXPORT,
    Cube,
    Export,
)

# 2**14 buckets give a standard error of 0.8 percent.
SKETCH_LOG_BUCKETS = 14


def profile_text(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and exact distinct counts, min and max values, and max length.

    The table is scanned once, and map-side aggregation keeps frequent values from skewing the shuffle.
    """
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    values_array = call("array", map(identifier, string_columns))
    unpivoted = df.selectExpr(
        f"posexplode(cast({values_array} AS array<string>)) AS (position, value)"
    )
    # Zero-count placeholders ensure that every column gets an output row, even if the table is empty.
    placeholders = [
        {"position": position, "times": 0} for position in range(len(string_columns))
    ]
    return (
        unpivoted.groupBy("position", "value")
        .agg(*aliased_columns(times="count(*)"))
        .unionByName(
            literal_rows(
                df.sparkSession,
                placeholders,
                "position int, value string, times bigint",
            )
        )
        .groupBy("position")
        .agg(
            *aliased_columns(
                column_name=f"string(get({call('array', map(literal, string_columns))}, position))",
                nb_rows="sum(times)",
                nb_null="sum(if(value IS NULL, times, 0))",
                nb_empty="sum(if(value = '', times, 0))",
                nb_distinct="count(value)",
                min_value="min(value)",
                max_value="max(value)",
                max_length="max(length(value))",
            )
        )
        .drop("position")
    )


def estimate_distinct_keys(transactions: DataFrame) -> DataFrame:
    """Estimate distinct transaction and parcel counts per source file, per year and overall.

    Each row is added to one HyperLogLog sketch per key; yearly and overall estimates merge the per-file sketches.
    """
    keys = {"nb_mutations": "id_mutation", "nb_parcels": "id_parcelle"}
    sketches = {
        name: f"hll_sketch_agg({blank_to_null(key)}, {SKETCH_LOG_BUCKETS})"
        for name, key in keys.items()
    }
    per_file = transactions.groupBy("file_year", "file_departement").agg(
        *aliased_columns(nb_rows="count(*)", **sketches)
    )
    estimates = aliased_columns(
        nb_rows="coalesce(sum(nb_rows), 0)",
        **{name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in keys},
    )
    null_year, null_department = aliased_columns(
        file_year="int(NULL)", file_departement="string(NULL)"
    )
    scopes = {
        "file": per_file.groupBy("file_year", "file_departement").agg(*estimates),
        "year": per_file.groupBy("file_year").agg(null_department, *estimates),
        "all": per_file.agg(null_year, null_department, *estimates),
    }
    return union_with_label("scope", scopes)


def inspect_cubes(documents: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise observations, documents, areas and finite values per table, year and geographic level."""
    select_exprs = (
        "try_cast(year AS int) AS year",
        "doc_id",
        "explode(observations) AS cell",
    )
    observations_by_table = {
        name: df.selectExpr(*select_exprs).select(
            "year", "doc_id", "cell.dimensions.geo", f"cell.{MEASURE_FIELD}"
        )
        for name, df in documents.items()
    }
    value = finite_or_null("value")
    area_stats = (
        union_with_label("table_name", observations_by_table)
        .groupBy("table_name", "year", "doc_id", "geo")
        .agg(
            *aliased_columns(
                nb_cells="count(*)",
                nb_values=f"count({value})",
                low=f"min({value})",
                high=f"max({value})",
            )
        )
    )
    return area_stats.groupBy(
        "table_name", "year", *aliased_columns(geo_level=geo_level("geo"))
    ).agg(
        *aliased_columns(
            nb_observations="sum(nb_cells)",
            nb_documents="count(DISTINCT doc_id)",
            nb_geo="count(DISTINCT geo)",
            nb_without_value="sum(nb_cells - nb_values)",
            min_value="min(low)",
            max_value="max(high)",
        )
    )


def _partition_path(dataset: str, year: str, department: str) -> str:
    return f"concat({literal(dataset)}, '/year=', string({year}), '/departement=', {department})"


def transaction_control_totals(transactions: DataFrame) -> DataFrame:
    """Compute control totals per landing folder: rows, distinct transactions and total street name length."""
    totals = transactions.groupBy("file_year", "file_departement").agg(
        *aliased_columns(
            nb_rows="count(*)",
            nb_mutations="count(DISTINCT id_mutation)",
            street_chars="coalesce(sum(length(adresse_nom_voie)), 0)",
        )
    )
    return totals.select(
        *aliased_columns(
            folder=_partition_path(SALES_DATASET, "file_year", "file_departement")
        ),
        "*",
    )


def document_control_totals(documents: DataFrame, cube: Cube) -> DataFrame:
    """Compute control totals per landing folder: documents, observations and finite values."""
    finite_observations = (
        f"filter(observations, cell -> {is_finite(f'cell.{MEASURE_FIELD}')})"
    )
    totals = documents.groupBy(
        *aliased_columns(year="try_cast(year AS int)"), "departement"
    ).agg(
        *aliased_columns(
            nb_documents="count(*)",
            nb_with_observations="count(observations)",
            nb_observations="coalesce(sum(array_size(observations)), 0)",
            nb_values=f"coalesce(sum(array_size({finite_observations})), 0)",
        )
    )
    return totals.select(
        *aliased_columns(
            folder=_partition_path(cube.dataset, "year", "departement"),
            source=literal(cube.dataset),
        ),
        "*",
    )


def export_control_totals(documents: Mapping[Export, DataFrame]) -> DataFrame:
    """Compute control totals per ingested export: records, distinct codes, total name length and non-null numeric values."""
    traffic_fields = re.findall(
        r"total_voyageurs_\d+", RAW_TABLES[TRAFFIC_EXPORT.table]
    )
    fields_by_export = {
        STATION_EXPORT: (
            "codes_uic",
            "nom",
            ["position_geographique.lon", "position_geographique.lat"],
        ),
        TRAFFIC_EXPORT: ("code_uic_complet", "nom_gare", traffic_fields),
    }

    def compute_totals(export: Export) -> DataFrame:
        code_field, name_field, numeric_fields = fields_by_export[export]
        records = documents[export].selectExpr(
            "dataset", "posexplode_outer(records) AS (position, record)"
        )
        return records.agg(
            *aliased_columns(
                object_key=literal(export.object_key),
                dataset="min(dataset)",
                nb_records="count(position)",
                nb_codes=f"count(DISTINCT record.{code_field})",
                name_chars=f"coalesce(sum(length(record.{name_field})), 0)",
                nb_numbers=" + ".join(
                    f"count(record.{field})" for field in numeric_fields
                ),
            )
        )

    return union_with_label(
        "export_name", {export.name: compute_totals(export) for export in documents}
    )
