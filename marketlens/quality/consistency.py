"""Consistency checks for values that are individually valid but contradict each other."""

from pyspark.sql import DataFrame

from marketlens.functions.aggregates import sum_where
from marketlens.functions.codes import CITIES_WITH_DISTRICTS, city_code, is_district
from marketlens.functions.geo import HAS_POSITION, IN_FRANCE, haversine_km
from marketlens.functions.sql import exprs, literal, aliased_columns, is_in, only_if
from marketlens.operators.joins import salted_join
from marketlens.operators.ranking import first_per_key
from marketlens.silver.cubes import AGE_BANDS, TOTAL, age_sex

# A sale further than this from its commune's centre cannot be in that commune.
MAX_COMMUNE_RADIUS_KM = 50.0


def census_mismatches(documents: DataFrame) -> DataFrame:
    """Return the census totals that differ from their sum by age band or by sex beyond the rounding tolerance.

    An incomplete breakdown has a null sum and does not count as a mismatch.
    """
    all_sexes = f"sex = {literal(TOTAL)}"
    all_ages = f"age_band = {literal(TOTAL)}"
    breakdowns = {
        "sum_of_ages": (f"{all_sexes} AND NOT {all_ages}", len(AGE_BANDS)),
        "sum_of_sexes": (f"{all_ages} AND NOT {all_sexes}", 2),
    }
    sums, mismatch_conditions = {}, []
    for name, (is_subtotal, nb_subtotals) in breakdowns.items():
        subtotal = only_if(is_subtotal, "population")
        sums[name] = only_if(f"count({subtotal}) = {nb_subtotals}", f"sum({subtotal})")
        # Each subtotal and the total can have a rounding error of up to 0.5.
        mismatch_conditions.append(f"2 * abs({name} - population) > {nb_subtotals + 1}")
    return (
        age_sex(documents, ages=(*AGE_BANDS, TOTAL))
        .groupBy("code_insee", "year")
        .agg(
            *aliased_columns(
                population=f"max({only_if(f'{all_sexes} AND {all_ages}', 'population')})",
                **sums,
            )
        )
        .filter(" OR ".join(mismatch_conditions))
    )


def amenity_double_counts(facilities: DataFrame) -> DataFrame:
    """Estimate how many facilities are counted at both city and district level, per city, vintage and domain.

    Facilities have no ID, so the overlap per facility type is the smaller of the city count and the district total.
    """
    in_district = is_district("code_insee")
    group_keys = ("code_commune", "year", "facility_dom")
    counts_by_type = (
        facilities.withColumns(exprs(code_commune=city_code("code_insee")))
        .filter(is_in("code_commune", (city.code for city in CITIES_WITH_DISTRICTS)))
        .groupBy(*group_keys, "facility_type")
        .agg(
            *aliased_columns(
                city=sum_where("nb", f"NOT {in_district}"),
                districts=sum_where("nb", in_district),
            )
        )
    )
    counts_by_domain = counts_by_type.groupBy(*group_keys).agg(
        *aliased_columns(
            nb_city="sum(city)",
            nb_districts="sum(districts)",
            nb_counted="sum(city + districts)",
            nb_double="sum(greatest(0, least(city, districts)))",
        )
    )
    return counts_by_domain.withColumns(
        exprs(pct_double=only_if("nb_counted > 0", "100D * nb_double / nb_counted"))
    )


def _commune_centres(geocoded_sales: DataFrame) -> DataFrame:
    """Estimate each commune's centre (`middle`) as the coordinates of a sale in its densest 0.1-degree grid cell.

    Cells in France take priority. Ties are broken by the department's sales count in the enclosing 1-degree cell.
    """
    grid_keys = aliased_columns(
        east="floor(longitude * 10)", north="floor(latitude * 10)"
    )
    aggregates = aliased_columns(
        nb="count(*)", middle="min(struct(longitude, latitude))"
    )
    cells = geocoded_sales.groupBy("code_commune", *grid_keys).agg(*aggregates)
    nb_nearby = "sum(nb) OVER (PARTITION BY left(code_commune, 2), floor(east / 10), floor(north / 10))"
    scored_cells = cells.select("*", "middle.*").withColumns(
        exprs(in_france=IN_FRANCE, nb_nearby=nb_nearby)
    )
    top_cells = first_per_key(
        scored_cells,
        ["code_commune"],
        ["in_france DESC", "nb DESC", "nb_nearby DESC", "east", "north"],
    )
    return top_cells.select("code_commune", "middle")


def misplaced_sales(
    sales: DataFrame, max_km: float = MAX_COMMUNE_RADIUS_KM
) -> DataFrame:
    """Return the sales over `max_km` from their commune's centre, flagging those explained by swapped coordinates.

    These outliers bias the commune's centroid, which determines its map marker and nearest station.
    """
    geocoded_sales = sales.filter(f"code_commune IS NOT NULL AND {HAS_POSITION}")
    centres = _commune_centres(geocoded_sales)
    centre_columns = ("middle.longitude", "middle.latitude")
    distance = haversine_km("longitude", "latitude", *centre_columns)
    swapped_distance = haversine_km("latitude", "longitude", *centre_columns)
    return (
        salted_join(geocoded_sales, centres, ["code_commune"])
        .withColumns(
            exprs(
                distance_km=distance, swapped=f"{swapped_distance} <= {literal(max_km)}"
            )
        )
        .filter(f"distance_km > {literal(max_km)}")
        .select(
            "id_mutation",
            "code_commune",
            "longitude",
            "latitude",
            "distance_km",
            "swapped",
        )
    )
