"""Clean the station and traffic exports and join them into one row per station."""

from pyspark.sql import DataFrame

from marketlens.functions.codes import commune_code
from marketlens.functions.parsing import finite_or_null, first_list_item
from marketlens.functions.sql import case, aliased_columns, struct
from marketlens.operators.joins import join_copartitioned
from marketlens.operators.ranking import deduplicate_by_key

TRAFFIC_PREFIX = "total_voyageurs_"


def get_latest_traffic(traffic: DataFrame) -> DataFrame:
    """Return the latest non-null annual passenger count per station code, breaking ties by highest count."""
    year_columns_desc = sorted(
        (name for name in traffic.columns if name.startswith(TRAFFIC_PREFIX)),
        reverse=True,
    )
    branches = {
        f"{name} IS NOT NULL": struct(
            frequentation_year=name.removeprefix(TRAFFIC_PREFIX), frequentation=name
        )
        for name in year_columns_desc
    }
    latest = traffic.groupBy(*aliased_columns(code_uic="code_uic_complet")).agg(
        *aliased_columns(offer=f"max({case(branches)})")
    )
    return latest.select("code_uic", "offer.frequentation", "offer.frequentation_year")


def clean_stations(stations: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return one row per station code, with its commune, segment, coordinates and latest known traffic."""
    normalized = stations.select(
        *aliased_columns(
            code_uic=first_list_item("codes_uic"),
            nom_gare="nom",
            code_commune=commune_code("codeinsee"),
            segment_drg=first_list_item("segment_drg"),
            longitude=finite_or_null("position_geographique.lon"),
            latitude=finite_or_null("position_geographique.lat"),
        )
    )
    deduplicated = deduplicate_by_key(normalized.filter("code_uic != ''"), "code_uic")
    return join_copartitioned(deduplicated, get_latest_traffic(traffic), ["code_uic"])
