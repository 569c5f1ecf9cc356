"""Rail access metrics per commune."""

from pyspark.sql import DataFrame

from marketlens.functions.codes import city_code
from marketlens.functions.geo import HAS_POSITION
from marketlens.functions.sql import exprs, literal, lookup, aliased_columns, only_if
from marketlens.gold.market import city_sales
from marketlens.operators.nearest import with_nearest_site

# Search radius for the nearest station. More distant stations (e.g. for island communes) are ignored.
MAX_STATION_KM = 150.0
# Maps the segment of a commune's highest-ranked station to its rail service class.
CLASS_BY_SEGMENT = {"A": "Hub majeur", "B": "Bien desservie"}
SERVED, UNSERVED = "Desservie", "Non desservie"

SALE_COLUMNS = ("code_commune", "longitude", "latitude")


def city_stations(stations_df: DataFrame) -> DataFrame:
    """Return all stations, with municipal district codes mapped to their parent city."""
    return stations_df.withColumns(exprs(code_commune=city_code("code_commune")))


def commune_transport(stations_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Aggregate stations and traffic per commune, falling back to the station nearest its sales centroid."""
    centroids_df = (
        city_sales(sales_df.filter(HAS_POSITION))
        .groupBy("code_commune")
        .agg(*aliased_columns(longitude="avg(longitude)", latitude="avg(latitude)"))
    )
    sites_df = stations_df.select("code_uic", "nom_gare", "longitude", "latitude")
    nearest_station_df = with_nearest_site(
        centroids_df, sites_df, MAX_STATION_KM, crowded=False
    )
    communes_df = (
        city_stations(stations_df.filter("code_commune IS NOT NULL"))
        .unionByName(nearest_station_df, allowMissingColumns=True)
        .groupBy("code_commune")
        .agg(
            *aliased_columns(
                nb_gares="count(code_uic)",
                frequentation_totale="sum(frequentation)",
                frequentation_year="max(frequentation_year)",
                best_segment_drg="min(segment_drg)",
                nearest="min(nearest)",
            )
        )
    )
    service_class = lookup(
        "best_segment_drg", CLASS_BY_SEGMENT, otherwise=literal(SERVED)
    )
    access_columns = exprs(
        desserte_class=f"if(nb_gares = 0, {literal(UNSERVED)}, {service_class})",
        distance_gare_km="if(nb_gares = 0, round(nearest.distance_km, 2), 0)",
        gare_proche_uic=only_if("nb_gares = 0", "nearest.site.code_uic"),
        gare_proche_nom=only_if("nb_gares = 0", "nearest.site.nom_gare"),
    )
    return communes_df.withColumns(access_columns).drop("nearest")
