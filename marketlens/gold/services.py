"""Amenity counts per commune."""

from pyspark.sql import DataFrame

from marketlens.functions.aggregates import sum_where
from marketlens.functions.codes import city_code
from marketlens.functions.ladders import EQUIPMENT
from marketlens.functions.sql import exprs, aliased_columns, is_in
from marketlens.operators.ranking import latest_year_per_key

# Maps each facility domain to its count column.
DOMAIN_COLUMNS = {
    "A": "nb_services",
    "B": "nb_commerces",
    "C": "nb_enseignement",
    "D": "nb_sante",
    "E": "nb_transport",
    "F": "nb_sport_culture",
    "G": "nb_tourisme",
}
# The five key amenities and the facility types that provide them.
KEY_AMENITIES = {
    "nb_medecin": ("D265",),
    "nb_pharmacie": ("D307",),
    "nb_ecole": ("C107", "C108", "C109"),
    "nb_supermarche": ("B104", "B105"),
    "nb_boulangerie": ("B207",),
}


def commune_services(facilities_df: DataFrame) -> DataFrame:
    """Count facilities by domain and key amenity for each city's latest year, and classify its amenity level."""
    count_filters = {
        **{
            name: is_in("facility_dom", [domain])
            for domain, name in DOMAIN_COLUMNS.items()
        },
        "nb_total": is_in("facility_dom", DOMAIN_COLUMNS),
        **{
            name: is_in("facility_type", types) for name, types in KEY_AMENITIES.items()
        },
    }
    yearly_counts_df = facilities_df.groupBy(
        *aliased_columns(code_commune=city_code("code_insee")), "year"
    ).agg(
        *aliased_columns(
            **{
                name: sum_where("nb", condition)
                for name, condition in count_filters.items()
            }
        )
    )
    key_amenity_count = " + ".join(f"int({name} > 0)" for name in KEY_AMENITIES)
    return latest_year_per_key(yearly_counts_df, "code_commune").withColumns(
        exprs(niveau_equipement=EQUIPMENT.classify(key_amenity_count))
    )
