"""Definitions of the silver (cleaned) and gold (serving) tables."""

from dataclasses import replace

from marketlens.storage.stores import Table

BY_YEAR = ("year",)
BY_YEAR_AND_DEPARTMENT = ("year", "code_departement")

SALES = Table(
    "sales_silver",
    "id_mutation string, date_mutation date, year int, month int, code_commune string, code_departement string, "
    "nom_commune string, type_local string, surface_reelle_bati double, nombre_pieces_principales int, "
    "valeur_fonciere double, prix_m2 double, longitude double, latitude double",
    key=("id_mutation",),
    partition_by=BY_YEAR_AND_DEPARTMENT,
)
# Write schema of the same table. A source file also contains sales dated in other years, so each row records
# its source file's year, which a backfill uses to identify the rows it wrote.
SALES_WITH_LINEAGE = replace(SALES, ddl=f"{SALES.ddl}, file_year int")
POPULATION = Table(
    "population_silver",
    "code_insee string, year int, nom_commune string, code_departement string, code_region string, population bigint",
    key=("code_insee", "year"),
    partition_by=BY_YEAR_AND_DEPARTMENT,
    small_folders=True,
)
INCOME = Table(
    "income_silver",
    "code_insee string, year int, code_departement string, revenu_median double",
    key=("code_insee", "year"),
    partition_by=BY_YEAR_AND_DEPARTMENT,
    small_folders=True,
)
AGE_SEX = Table(
    "age_sex_silver",
    "code_insee string, year int, sex string, age_band string, population bigint",
    key=("code_insee", "year", "sex", "age_band"),
    partition_by=BY_YEAR,
)
FACILITIES = Table(
    "facilities_silver",
    "code_insee string, year int, facility_dom string, facility_type string, nb bigint",
    key=("code_insee", "year", "facility_dom", "facility_type"),
    partition_by=("year", "area"),
    small_folders=True,
    derived={"area": "left(code_insee, 2)"},
)
# Write schema of the same table, with lineage columns identifying each row's source document.
FACILITIES_WITH_LINEAGE = replace(
    FACILITIES, ddl=f"{FACILITIES.ddl}, doc_id bigint, ingested_at timestamp"
)
STATIONS = Table(
    "stations_silver",
    "code_uic string, nom_gare string, code_commune string, segment_drg string, longitude double, latitude double, "
    "frequentation bigint, frequentation_year int",
    key=("code_uic",),
)

_MARKET_COLUMNS = (
    "code_departement string, region string, population bigint, insee_ref_year int, type_commune string, "
    "revenu_median double, revenu_ref_year int, affordability_years double, m2_par_an double, "
    "affordability_class string, prix_m2_median double, prix_m2_mean double, surface_median double, "
    "nb_transactions bigint, longitude double, latitude double, period_start date, period_end date"
)
CITY_METRICS = Table(
    "city_metrics_gold",
    f"code_commune string, year int, nom_commune string, {_MARKET_COLUMNS}",
    key=("code_commune", "year"),
    partition_by=BY_YEAR,
    served=True,
    published_as="market.city_metrics",
)
DISTRICT_METRICS = Table(
    "district_metrics_gold",
    "code_arrondissement string, year int, nom_arrondissement string, code_commune_parent string, "
    f"nom_commune_parent string, {_MARKET_COLUMNS}",
    key=("code_arrondissement", "year"),
    served=True,
    published_as="market.arrondissement_metrics",
)
PRICE_TREND = Table(
    "price_trend_gold",
    "code_commune string, year int, month int, prix_m2_median double, nb_transactions bigint",
    key=("code_commune", "year", "month"),
    partition_by=BY_YEAR,
    served=True,
    published_as="market.city_price_trend",
)
PRICE_BY_TYPE = Table(
    "price_by_type_gold",
    "code_commune string, type_local string, prix_m2_median double, surface_median double, nb_transactions bigint",
    key=("code_commune", "type_local"),
    served=True,
    published_as="market.housing_price_by_type",
)
AGE_PROFILE = Table(
    "age_profile_gold",
    "code_commune string, year int, population_total bigint, pct_moins25 double, pct_25_64 double, "
    "pct_65plus double, part_femmes double",
    key=("code_commune", "year"),
    served=True,
    published_as="demographics.commune_profile",
)
CITY_STATIONS = Table(
    "stations_gold",
    STATIONS.ddl,
    key=STATIONS.key,
    served=True,
    published_as="mobility.gares",
)
TRANSPORT = Table(
    "commune_transport_gold",
    "code_commune string, nb_gares bigint, frequentation_totale bigint, frequentation_year int, "
    "best_segment_drg string, desserte_class string, distance_gare_km double, gare_proche_uic string, "
    "gare_proche_nom string",
    key=("code_commune",),
    served=True,
    published_as="mobility.commune_transport",
)
SERVICES = Table(
    "commune_services_gold",
    "code_commune string, year int, nb_services bigint, nb_commerces bigint, nb_enseignement bigint, "
    "nb_sante bigint, nb_transport bigint, nb_sport_culture bigint, nb_tourisme bigint, nb_total bigint, "
    "nb_medecin bigint, nb_pharmacie bigint, nb_ecole bigint, nb_supermarche bigint, nb_boulangerie bigint, "
    "niveau_equipement string",
    key=("code_commune",),
    served=True,
    published_as="services.commune_equipements",
)

SILVER_TABLES = (SALES, POPULATION, INCOME, AGE_SEX, FACILITIES, STATIONS)
GOLD_TABLES = (
    CITY_METRICS,
    DISTRICT_METRICS,
    PRICE_TREND,
    PRICE_BY_TYPE,
    AGE_PROFILE,
    CITY_STATIONS,
    TRANSPORT,
    SERVICES,
)
TABLES_BY_NAME = {table.name: table for table in SILVER_TABLES + GOLD_TABLES}
