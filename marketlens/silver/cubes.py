"""Flatten nested statistical documents into one row per commune, vintage and cube cell.

The same cell can be delivered multiple times with revised values. Deduplication keeps the latest
delivery, ordering by `ingested_at`, then `doc_id`, then position in the document, all descending.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.catalog import AGE_SEX, FACILITIES, INCOME, POPULATION
from marketlens.functions.codes import (
    commune_code,
    geo_commune_code,
    is_communal_geo,
    is_district,
)
from marketlens.functions.parsing import is_finite
from marketlens.functions.rounding import try_round_to_integer
from marketlens.functions.sql import aliased_columns, is_in, only_if, struct
from marketlens.operators.ordered import OrderedScan, running_max
from marketlens.operators.ranking import first_per_key, deduplicate_by_key
from marketlens.sources.schemas import MEASURE_FIELD

DELIVERY_ORDER = ("ingested_at", "doc_id", "position")
VINTAGE = "try_cast(year AS int) AS year"

# INSEE codes: the total across categories, the sexes, the disjoint age bands,
# the median income in euros per year, the facility domains and the prefix pattern for leaf facility types.
TOTAL = "_T"
WOMEN, MEN = "F", "M"
AGE_BANDS = ("Y_LT15", "Y15T24", "Y25T39", "Y40T54", "Y55T64", "Y65T79", "Y_GE80")
MEDIAN_INCOME, EUROS_PER_YEAR = "MED_SL", "EUR_YR"
FACILITY_DOMAINS = ("A", "B", "C", "D", "E", "F", "G")
LEAF_FACILITY_TYPE = "^[A-G][0-9]"


def extract_commune_observations(
    documents: DataFrame, dimensions: Sequence[str], *conditions: str
) -> DataFrame:
    """Return one row per commune or district observation matching the conditions, with its delivery order columns."""
    return (
        documents.selectExpr(
            VINTAGE,
            "ingested_at",
            "doc_id",
            "posexplode(observations) AS (position, cell)",
        )
        .select("year", *DELIVERY_ORDER, "cell.dimensions.*", f"cell.{MEASURE_FIELD}")
        .filter(" AND ".join([*conditions, is_communal_geo("geo")]))
        .selectExpr(
            f"{geo_commune_code('geo')} AS code_insee",
            "year",
            *dimensions,
            "value",
            *DELIVERY_ORDER,
        )
    )


def keep_latest_delivery(observations: DataFrame, key: Sequence[str]) -> DataFrame:
    return first_per_key(observations, key, [f"{name} DESC" for name in DELIVERY_ORDER])


def _extract_population_totals(documents: DataFrame) -> DataFrame:
    observations = extract_commune_observations(
        documents, ["sex", "age"], is_in("age", [TOTAL]), is_in("sex", [TOTAL])
    )
    return observations.selectExpr(
        *POPULATION.key,
        f"{try_round_to_integer('value')} AS population",
        *DELIVERY_ORDER,
    )


def build_commune_directory(communes: DataFrame) -> DataFrame:
    """Deduplicate communes to one name, department and region per normalised commune code."""
    entries = communes.filter("code IS NOT NULL").selectExpr(
        f"{commune_code('code')} AS code_insee",
        "nom AS nom_commune",
        "code_departement",
        "code_region",
    )
    return deduplicate_by_key(entries, "code_insee")


def extract_listed_communes(documents: DataFrame) -> DataFrame:
    """Explode each document's embedded commune list, keeping the document's vintage."""
    return documents.selectExpr(VINTAGE, "inline(communes)")


def reconcile_embedded_directory(
    documents: DataFrame, communes: DataFrame
) -> DataFrame:
    """Build a directory from the embedded commune lists and flag the entries found in the official list."""
    official_codes = communes.select(
        *aliased_columns(code_insee=commune_code("code"), official="true")
    ).distinct()
    embedded_directory = build_commune_directory(extract_listed_communes(documents))
    return embedded_directory.join(official_codes, "code_insee", "left").select(
        *embedded_directory.columns,
        *aliased_columns(
            geo_kind=f"if({is_district('code_insee')}, 'ARM', 'COM')",
            in_official_list="official IS NOT NULL",
        ),
    )


def population(documents: DataFrame, communes: DataFrame) -> DataFrame:
    """Return the total population per known commune and vintage, with commune name, department and region.

    Falls back to the documents' embedded commune lists when the official `communes` list is empty.
    """
    directory = build_commune_directory(
        extract_listed_communes(documents) if communes.isEmpty() else communes
    )
    totals = keep_latest_delivery(_extract_population_totals(documents), POPULATION.key)
    return totals.join(directory, "code_insee").selectExpr(*POPULATION.columns)


def age_sex(documents: DataFrame, ages: Sequence[str] = AGE_BANDS) -> DataFrame:
    """Return the population per commune, vintage, sex and age band. Overlapping age groups are excluded by default."""
    observations = extract_commune_observations(
        documents, ["sex", "age"], is_in("age", ages), is_in("sex", [WOMEN, MEN, TOTAL])
    )
    latest = keep_latest_delivery(
        observations.withColumnRenamed("age", "age_band"), AGE_SEX.key
    )
    return latest.selectExpr(
        *AGE_SEX.key, f"{try_round_to_integer('value')} AS population"
    )


def income(documents: DataFrame) -> DataFrame:
    """Return the median annual income per commune and vintage, with the department from the embedded commune lists."""
    conditions = (
        is_in("filosofi_measure", [MEDIAN_INCOME]),
        is_in("unit_measure", [EUROS_PER_YEAR]),
        is_finite("value"),
    )
    medians = keep_latest_delivery(
        extract_commune_observations(
            documents, ["filosofi_measure", "unit_measure"], *conditions
        ),
        INCOME.key,
    )
    departments = (
        extract_listed_communes(documents)
        .groupBy(*aliased_columns(code_insee=commune_code("code")), "year")
        .agg(*aliased_columns(code_departement="min(code_departement)"))
    )
    enriched = medians.join(departments, list(INCOME.key), "left")
    return enriched.selectExpr(
        *INCOME.key, "code_departement", "round(value, 2) AS revenu_median"
    )


def delivered_facilities(documents: DataFrame) -> DataFrame:
    """Return facility counts per commune, vintage and leaf type, with the source `doc_id` and `ingested_at`."""
    conditions = (
        is_in("facility_dom", FACILITY_DOMAINS),
        is_finite("value"),
        f"facility_type RLIKE '{LEAF_FACILITY_TYPE}'",
    )
    latest = keep_latest_delivery(
        extract_commune_observations(
            documents, ["facility_dom", "facility_type"], *conditions
        ),
        FACILITIES.key,
    )
    return latest.selectExpr(
        *FACILITIES.key,
        f"{try_round_to_integer('value')} AS nb",
        "doc_id",
        "ingested_at",
    )


def facilities(documents: DataFrame) -> DataFrame:
    """Return facility counts per commune, vintage and leaf type, excluding totals."""
    return delivered_facilities(documents).drop("doc_id", "ingested_at")


def find_population_revisions(documents: DataFrame) -> DataFrame:
    """Return census totals that changed between deliveries, with the change count and last change timestamp."""
    deliveries = _extract_population_totals(documents).filter("population IS NOT NULL")
    delivery_struct = struct(*DELIVERY_ORDER, "population")
    is_change = "population != previous.population"
    scan = OrderedScan.of(deliveries, POPULATION.key, DELIVERY_ORDER)
    history = scan.add(previous=running_max(delivery_struct).before_row()).rows()
    revision_stats = history.groupBy(*POPULATION.key).agg(
        *aliased_columns(
            nb_deliveries="count(*)",
            first_population=f"min({delivery_struct}).population",
            last_population=f"max({delivery_struct}).population",
            nb_changes=f"count_if({is_change})",
            last_changed_at=f"max({only_if(is_change, 'ingested_at')})",
        )
    )
    return revision_stats.filter("nb_changes > 0")
