"""Price distribution statistics: approximate quantiles and per-city outlier removal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.functions.rounding import to_hundredths
from marketlens.functions.sql import call, literal, aliased_columns
from marketlens.gold.market import CITY_YEAR, city_sales, filter_dated_sales
from marketlens.operators.trimming import trim_until_stable

# A sketch's rank error is at most n / accuracy. It is exact for groups with far fewer rows than `accuracy`.
MEDIAN_ACCURACY = 20_000
QUANTILE_ACCURACY = 1_000
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def estimated_city_medians(
    sales: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Estimate median price and area per city and year with mergeable sketches, in one shuffle and bounded memory."""
    aggregations = aliased_columns(
        nb_transactions="count(*)",
        prix_m2_median=f"percentile_approx(prix_m2, 0.5, {accuracy:d})",
        surface_median=f"percentile_approx(surface_reelle_bati, 0.5, {accuracy:d})",
    )
    return city_sales(filter_dated_sales(sales)).groupBy(*CITY_YEAR).agg(*aggregations)


def estimated_price_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate price percentiles per dwelling type at department and national level."""
    keys = ["type_local", "code_departement"]
    fractions = call("array", (literal(percentile / 100) for percentile in percentiles))
    quantiles = sales.groupingSets([keys, ["type_local"]], *keys).agg(
        *aliased_columns(
            scope="if(grouping(code_departement) = 1, 'country', 'department')",
            nb_transactions="count(*)",
            percentiles=call("array", map(literal, percentiles)),
            prices=f"percentile_approx(prix_m2, {fractions}, {accuracy:d})",
        )
    )
    return (
        quantiles.filter("scope = 'country' OR code_departement IS NOT NULL")
        .selectExpr(
            "*", "inline(arrays_zip(percentiles, prices)) AS (percentile, prix_m2)"
        )
        .select(
            "scope",
            "code_departement",
            "type_local",
            "percentile",
            "nb_transactions",
            "prix_m2",
        )
    )


def trim_outliers(sales: DataFrame, min_sales: int = 10) -> DataFrame:
    """Summarize prices per city and year after iteratively removing outliers (1.5 * IQR rule) until none remain.

    The cleaning bounds limit the data to fewer than two million distinct prices, regardless of a city's sales volume.
    """
    return trim_until_stable(
        city_sales(filter_dated_sales(sales)),
        CITY_YEAR,
        to_hundredths("prix_m2"),
        min_sales,
    ).selectExpr(
        *CITY_YEAR,
        "nb_values AS nb_transactions",
        "nb_kept",
        "nb_passes AS nb_rounds",
        "lowest / 100 AS min_prix_m2",
        "highest / 100 AS max_prix_m2",
        "total / nb_kept / 100 AS mean_prix_m2",
    )
