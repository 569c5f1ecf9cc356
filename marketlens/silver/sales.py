"""Clean raw transaction rows into sales with a reliable price per square metre.

A transaction repeats its total price on the row of every dwelling, outbuilding and plot it covers, so a
price per square metre is only meaningful when it covers exactly one dwelling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from marketlens.catalog import SALES, SALES_WITH_LINEAGE
from marketlens.functions.codes import commune_code
from marketlens.functions.parsing import (
    blank_to_null,
    parse_iso_date,
    parse_decimal,
    parse_count,
)
from marketlens.functions.sql import (
    case,
    exprs,
    aliased_columns,
    is_in,
    only_if,
    struct,
)
from marketlens.operators.frames import union_all
from marketlens.operators.joins import lookup_join
from marketlens.storage.scratch import materialize

# Values that identify a dwelling sale, and validation bounds for floor area and price.
SALE_NATURE = "Vente"
HOUSE, FLAT = "Maison", "Appartement"
MIN_SURFACE_EXCLUSIVE = 9
MIN_PRICE_M2, MAX_PRICE_M2 = 500, 20_000

IS_SALE = is_in("nature_mutation", [SALE_NATURE])
IS_HOUSE = is_in("type_local", [HOUSE])
IS_DWELLING_SALE = f"({IS_SALE} AND {is_in('type_local', [HOUSE, FLAT])})"

# Parsing expressions for the raw string columns.
PARSED_COLUMNS = {
    **{
        name: blank_to_null(name)
        for name in ("id_mutation", "id_parcelle", "code_departement", "nom_commune")
    },
    **{
        name: parse_decimal(name)
        for name in ("surface_reelle_bati", "valeur_fonciere", "longitude", "latitude")
    },
    "date_mutation": parse_iso_date("date_mutation"),
    "code_commune": commune_code(blank_to_null("code_commune")),
    "nombre_pieces_principales": parse_count("nombre_pieces_principales"),
}


def price_per_m2(value: str, surface: str) -> str:
    """Build a SQL expression for the exact quotient `value / surface`, rounded half up to cents.

    Most rows use floating-point arithmetic. Only the few near a half-cent rounding tie fall back
    to slower decimal arithmetic.
    """
    cents = f"try_divide({value} * 100, {surface})"
    exact_value, exact_surface = (
        f"try_cast({operand} AS decimal(33, 16))" for operand in (value, surface)
    )
    exact_cents = (
        f"double(({exact_value} * 200 + {exact_surface}) div ({exact_surface} * 2))"
    )
    is_near_tie = f"abs({cents} % 1 - 0.5) < 1e-6 AND {surface} >= 1"
    return f"(coalesce({only_if(is_near_tie, exact_cents)}, rint({cents})) / 100)"


def parse_dwelling_sales(transactions: DataFrame) -> DataFrame:
    """Parse house and flat sale rows and derive the year, month and price per square metre, without validation."""
    price = price_per_m2("valeur_fonciere", "surface_reelle_bati")
    parsed = transactions.filter(IS_DWELLING_SALE).withColumns(exprs(**PARSED_COLUMNS))
    return parsed.withColumns(
        exprs(year="year(date_mutation)", month="month(date_mutation)", prix_m2=price)
    )


def _first_violated_bound(value: str, surface: str, price: str) -> str:
    """Build a SQL expression naming the first range check a dwelling fails, or null if all pass."""
    return case(
        {
            f"{surface} IS NULL OR {surface} <= {MIN_SURFACE_EXCLUSIVE}": "'bad_surface'",
            f"{value} IS NULL OR {value} <= 0": "'bad_value'",
            f"{price} < {MIN_PRICE_M2}": "'price_too_low'",
            f"{price} > {MAX_PRICE_M2}": "'price_too_high'",
        }
    )


def _aggregate_per_transaction(
    transactions: DataFrame,
    columns: Sequence[str],
    agg_expr: str,
    condition: Column | bool = True,
) -> DataFrame:
    """Return one dwelling row per transaction, selected by `agg_expr`, with an `is_clean` flag.

    Uses an aggregation rather than a window count so that a skewed transaction with millions of rows
    is reduced to one row per task before the shuffle. The columns are packed into one struct so that
    every use of the result within a plan reuses that shuffle. They are null for dwellings that fail
    the range checks or do not match `condition`.
    """
    is_valid = f"{_first_violated_bound('valeur_fonciere', 'surface_reelle_bati', 'prix_m2')} IS NULL"
    dwelling_struct = only_if(
        is_valid, struct(*(name for name in columns if name != "id_mutation"))
    )
    output_columns = (
        name if name == "id_mutation" else f"dwelling.{name}" for name in columns
    )
    return (
        parse_dwelling_sales(transactions)
        .withColumn("dwelling", when(lit(condition), expr(dwelling_struct)))
        .groupBy("id_mutation")
        .agg(*aliased_columns(nb_dwellings="count(*)", dwelling=agg_expr))
        .selectExpr(
            *output_columns, "nb_dwellings = 1 AND dwelling IS NOT NULL AS is_clean"
        )
    )


def flag_clean_transactions(transactions: DataFrame) -> DataFrame:
    """Return one row per dwelling sale transaction, with an `is_clean` flag.

    The other columns come from the earliest ingested dwelling, the only one that could have been published.
    """
    return _aggregate_per_transaction(
        transactions, SALES_WITH_LINEAGE.columns, "min_by(dwelling, ingested_at)"
    )


def clean_sales(
    transactions: DataFrame,
    columns: Sequence[str] | None = None,
    condition: Column | bool = True,
) -> DataFrame:
    """Return one typed row per valid single-dwelling sale matching `condition`.

    Only the requested `columns` are shuffled. For invalid or non-matching dwellings, only the ID is shuffled.
    """
    flagged = _aggregate_per_transaction(
        transactions, columns or SALES.columns, "first(dwelling)", condition
    )
    return flagged.filter("is_clean").drop("is_clean")


def get_rejected_rows(transactions: DataFrame) -> DataFrame:
    """Return the raw rows rejected by cleaning, unchanged, with the first failed rule as `outcome`."""
    out_of_scope = transactions.filter(f"{IS_DWELLING_SALE} IS NOT TRUE").withColumns(
        exprs(outcome=f"if({IS_SALE}, 'not_a_dwelling', 'not_a_sale')")
    )
    dwellings = transactions.filter(IS_DWELLING_SALE)
    multi_dwelling_counts = materialize(
        dwellings.groupBy("id_mutation").count().filter("count > 1")
    )
    violation = _first_violated_bound(
        "value", "surface", price_per_m2("value", "surface")
    )
    flagged = (
        lookup_join(
            dwellings, multi_dwelling_counts, ["id_mutation"], "left"
        ).withColumns(
            exprs(
                value=parse_decimal("valeur_fonciere"),
                surface=parse_decimal("surface_reelle_bati"),
            )
        )
        # Use explode to evaluate this once; filter pushdown on a plain column would repeat the parse per reference.
        .selectExpr(
            *transactions.columns,
            f"explode(array(if(count > 1, 'several_dwellings', {violation}))) AS outcome",
        )
    )
    return out_of_scope.unionByName(flagged.filter("outcome IS NOT NULL"))


def build_cleaning_funnel(transactions: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count rows per source file and outcome. The `kept` count is input rows minus rejected rows."""
    file_key = ("file_year", "file_departement")
    input_counts = transactions.groupBy(*file_key).agg(
        *aliased_columns(outcome="'kept'", nb_rows="count(*)")
    )
    rejected_counts = rejected.groupBy(*file_key, "outcome").count()
    deltas = rejected_counts.selectExpr(
        *file_key, "stack(2, outcome, count, 'kept', -count) AS (outcome, nb_rows)"
    )
    totals = (
        union_all([input_counts, deltas])
        .groupBy(*file_key, "outcome")
        .agg(*aliased_columns(nb_rows="sum(nb_rows)"))
    )
    return totals.filter("nb_rows > 0")


def compute_multi_unit_prices(transactions: DataFrame) -> DataFrame:
    """Compute the price per square metre of total floor area for transactions with multiple distinct dwellings."""
    dwellings = (
        parse_dwelling_sales(transactions)
        .groupBy(
            "id_mutation",
            "id_parcelle",
            "type_local",
            "surface_reelle_bati",
            "nombre_pieces_principales",
        )
        .agg(
            *aliased_columns(
                valeur_fonciere="max(valeur_fonciere)", code_commune="min(code_commune)"
            )
        )
    )
    surface = "try_cast(surface_reelle_bati AS decimal(28, 14))"
    transaction_totals = dwellings.groupBy("id_mutation").agg(
        *aliased_columns(
            code_commune="min(code_commune)",
            nb_dwellings="count(*)",
            nb_measured=f"count_if({surface} > {MIN_SURFACE_EXCLUSIVE})",
            total_surface=f"double(sum({surface}))",
            valeur_fonciere="max(valeur_fonciere)",
        )
    )
    return (
        transaction_totals.filter("nb_dwellings > 1 AND nb_measured = nb_dwellings")
        .withColumns(exprs(prix_m2=price_per_m2("valeur_fonciere", "total_surface")))
        .filter(f"prix_m2 BETWEEN {MIN_PRICE_M2} AND {MAX_PRICE_M2}")
        .drop("nb_measured")
    )
