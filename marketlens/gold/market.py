"""Prices, sales volumes and affordability per city and district."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.catalog import (
    CITY_METRICS,
    DISTRICT_METRICS,
    PRICE_BY_TYPE,
    PRICE_TREND,
)
from marketlens.functions.codes import city_code, is_district, parent_name
from marketlens.functions.ladders import AFFORDABILITY, SIZE
from marketlens.functions.rounding import as_decimal, to_hundredths, rounded_ratio
from marketlens.functions.sql import exprs, aliased_columns, only_if, struct
from marketlens.operators.joins import join_copartitioned
from marketlens.operators.medians import lower_medians

# Affordability is the price of a home of this many square metres, in years of median income.
TYPICAL_HOME_M2 = 70
CITY_YEAR = ["code_commune", "year"]
# Sales columns required by the yearly and monthly tables.
SALE_COLUMNS = (
    "date_mutation",
    "year",
    "month",
    "code_commune",
    "code_departement",
    "nom_commune",
    "surface_reelle_bati",
    "prix_m2",
    "longitude",
    "latitude",
)


def latest_figures(
    population_df: DataFrame, income_df: DataFrame, region_labels_df: DataFrame
) -> DataFrame:
    """Return each commune's latest population and income (their years may differ), with its region and size class."""
    census_struct_df = population_df.join(
        region_labels_df, "code_region", "left"
    ).selectExpr(
        "code_insee",
        f"{struct('year', 'nom_commune', 'region_name', 'population')} AS census",
    )
    income_struct_df = income_df.selectExpr(
        "code_insee", f"{struct('year', 'revenu_median')} AS income"
    )
    return (
        census_struct_df.unionByName(income_struct_df, allowMissingColumns=True)
        .groupBy("code_insee")
        .agg(
            *aliased_columns(
                nom_commune="max(census).nom_commune",
                region="max(census).region_name",
                population="max(census).population",
                insee_ref_year="max(census).year",
                type_commune=SIZE.classify("max(census).population"),
                revenu_median="max(income).revenu_median",
                revenu_ref_year="max(income).year",
            )
        )
    )


def city_sales(sales_df: DataFrame) -> DataFrame:
    """Drop sales without a commune code and map district codes to their parent city."""
    return sales_df.filter("code_commune IS NOT NULL").withColumns(
        exprs(code_commune=city_code("code_commune"))
    )


def filter_dated_sales(sales_df: DataFrame) -> DataFrame:
    return sales_df.filter("year IS NOT NULL")


def with_affordability(df: DataFrame) -> DataFrame:
    """Add affordability metrics derived from `prix_m2_median` and `revenu_median`."""
    price = as_decimal("prix_m2_median")
    income = as_decimal("revenu_median")
    years = only_if(
        "revenu_median > 0", rounded_ratio(f"{price} * {TYPICAL_HOME_M2}", income, 1)
    )
    ratios_df = df.withColumns(
        exprs(affordability_years=years, m2_par_an=rounded_ratio(income, price, 1))
    )
    return ratios_df.withColumns(
        exprs(affordability_class=AFFORDABILITY.classify("affordability_years"))
    )


def _yearly_totals(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales per city and year.

    Pre-aggregates by the two string columns, because `min` on a string would force Spark to sort all sales.
    """
    axes = ("longitude", "latitude")
    preaggregated_df = sales_df.groupBy(
        *CITY_YEAR, "nom_commune", "code_departement"
    ).agg(
        *aliased_columns(
            nb_sales="count(*)",
            cents=f"sum({to_hundredths('prix_m2')})",
            **{axis: f"sum(try_cast({axis} AS decimal(28, 12)))" for axis in axes},
            **{f"nb_{axis}": f"count({axis})" for axis in axes},
            period_start="min(date_mutation)",
            period_end="max(date_mutation)",
        )
    )
    return preaggregated_df.groupBy(*CITY_YEAR).agg(
        *aliased_columns(
            name_on_deeds="min(nom_commune)",
            code_departement="min(code_departement)",
            prix_m2_mean=rounded_ratio("sum(cents)", "sum(nb_sales) * 100", 2),
            **{
                axis: rounded_ratio(f"sum({axis})", f"sum(nb_{axis})", 6)
                for axis in axes
            },
            period_start="min(period_start)",
            period_end="max(period_end)",
        )
    )


def _price_and_surface_medians(sales_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median price, median floor area and number of sales per key.

    Floor areas are rounded first to limit their cardinality, which is safe because rounding preserves order.
    """
    rounded_area = "if(surface_reelle_bati % 1 = 0, surface_reelle_bati, round(surface_reelle_bati, 2))"
    return lower_medians(
        sales_df,
        keys,
        {"prix_m2_median": "prix_m2", "surface_median": rounded_area},
        "nb_transactions",
    )


def _yearly_market(sales_df: DataFrame, commune_stats_df: DataFrame) -> DataFrame:
    market_df = join_copartitioned(
        _price_and_surface_medians(sales_df, CITY_YEAR),
        _yearly_totals(sales_df),
        CITY_YEAR,
    )
    enriched_df = join_copartitioned(
        market_df,
        commune_stats_df.withColumnRenamed("code_insee", "code_commune"),
        ["code_commune"],
    )
    return with_affordability(
        enriched_df.withColumns(
            exprs(nom_commune="coalesce(nom_commune, name_on_deeds)")
        )
    )


def city_metrics(sales_df: DataFrame, commune_stats_df: DataFrame) -> DataFrame:
    """Compute market metrics per city and sale year, enriched with the city's latest population and income."""
    return _yearly_market(
        city_sales(filter_dated_sales(sales_df)), commune_stats_df
    ).selectExpr(*CITY_METRICS.columns)


def district_metrics(sales_df: DataFrame, commune_stats_df: DataFrame) -> DataFrame:
    """Compute market metrics per municipal district and sale year, with the parent city's code and name."""
    district_columns = exprs(
        code_arrondissement="code_commune",
        nom_arrondissement="nom_commune",
        code_commune_parent=city_code("code_commune"),
        nom_commune_parent=parent_name("code_commune"),
    )
    market_df = _yearly_market(
        filter_dated_sales(sales_df).filter(is_district("code_commune")),
        commune_stats_df,
    )
    return market_df.withColumns(district_columns).selectExpr(*DISTRICT_METRICS.columns)


def median_prices(sales_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median price and number of sales per city and period."""
    return lower_medians(
        city_sales(filter_dated_sales(sales_df)),
        keys,
        {"prix_m2_median": "prix_m2"},
        "nb_transactions",
    )


def price_trend(sales_df: DataFrame) -> DataFrame:
    """Compute each city's monthly median price series. Months without sales are omitted."""
    return median_prices(sales_df, PRICE_TREND.key)


def price_by_type(sales_df: DataFrame) -> DataFrame:
    """Compute the median price and floor area per city and dwelling type, across all years."""
    return _price_and_surface_medians(city_sales(sales_df), PRICE_BY_TYPE.key)
