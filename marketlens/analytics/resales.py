"""Price growth measured from repeat sales.

Median prices vary with the mix of homes sold; comparing sales of the same home isolates the market trend.
"""

from pyspark.sql import DataFrame

from marketlens.functions.sql import exprs, aliased_columns, struct
from marketlens.operators.medians import lower_medians
from marketlens.operators.ordered import OrderedScan, running_max

# Deeds have no dwelling id, so dwellings are identified by a composite key of location and physical attributes.
PROPERTY_COLUMNS = (
    "id_parcelle",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
)
ADDRESS_COLUMNS = ("adresse_numero", "adresse_nom_voie")
SALE_ORDER = ("date_mutation", "id_mutation")
SALE_COLUMNS = (
    *PROPERTY_COLUMNS,
    *ADDRESS_COLUMNS,
    *SALE_ORDER,
    "code_departement",
    "year",
    "prix_m2",
)
# Resales after a shorter holding period reflect the individual deal more than the market.
MIN_DAYS_HELD = 180


def resale_growth(sales: DataFrame, min_days_held: int = MIN_DAYS_HELD) -> DataFrame:
    """Return sale and resale counts, median annualized growth and median days held per department and year.

    Only sales with a date and a parcel id are included. Both medians are null for groups with no resales.
    Sales are matched on parcel, type, floor area, rooms and address, so a home extended between sales is not
    matched. Each sale is compared only with the preceding one: n sales of a dwelling give n - 1 pairs.
    """
    normalized_address = exprs(
        **{name: f"upper(trim(coalesce({name}, '')))" for name in ADDRESS_COLUMNS}
    )
    valid_sales = sales.filter(
        "id_parcelle IS NOT NULL AND date_mutation IS NOT NULL"
    ).withColumns(normalized_address)
    previous_sale = running_max(struct(*SALE_ORDER, "prix_m2")).before_row()
    scan = OrderedScan.of(
        valid_sales, (*PROPERTY_COLUMNS, *ADDRESS_COLUMNS), SALE_ORDER
    )
    sale_pairs = (
        scan.add(previous=previous_sale)
        .rows()
        .withColumns(exprs(days="datediff(date_mutation, previous.date_mutation)"))
    )
    resales = sale_pairs.filter(f"days >= {max(min_days_held, 1):d}")
    measures = {
        "yearly_growth_pct": "rint(1000 * (pow(prix_m2 / previous.prix_m2, 365.25D / days) - 1)) / 10",
        "days_held": "double(days)",
    }
    group_key = exprs(period=struct("code_departement", "year"))
    medians = lower_medians(
        resales.withColumns(group_key), ["period"], measures, "nb_resales"
    )
    volumes = (
        scan.rows()
        .withColumns(group_key)
        .groupBy("period")
        .agg(*aliased_columns(nb_sales="count(*)"))
    )
    return volumes.join(medians, "period", "left").select(
        "period.*",
        "nb_sales",
        *aliased_columns(
            nb_resales="coalesce(nb_resales, 0)",
            yearly_growth_pct="yearly_growth_pct",
            days_held="int(days_held)",
        ),
    )
