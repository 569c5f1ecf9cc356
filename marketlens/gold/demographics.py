"""Age distribution per commune."""

from pyspark.sql import DataFrame

from marketlens.functions.aggregates import sum_where
from marketlens.functions.codes import is_district
from marketlens.functions.rounding import rounded_ratio
from marketlens.functions.sql import exprs, aliased_columns, is_in
from marketlens.silver.cubes import TOTAL, WOMEN

# The census age bands included in each published percentage column.
AGE_BANDS_BY_GROUP = {
    "pct_moins25": ("Y_LT15", "Y15T24"),
    "pct_25_64": ("Y25T39", "Y40T54", "Y55T64"),
    "pct_65plus": ("Y65T79", "Y_GE80"),
}


def age_profile(age_sex_df: DataFrame) -> DataFrame:
    """Compute the population percentages of three age groups and of women per inhabited commune and census year.

    Districts are excluded because the census also publishes totals for their parent cities.
    """
    is_total = is_in("sex", [TOTAL])
    group_filters = {
        name: f"{is_total} AND {is_in('age_band', bands)}"
        for name, bands in AGE_BANDS_BY_GROUP.items()
    }
    group_filters["part_femmes"] = is_in("sex", [WOMEN])
    population_sums = {
        name: sum_where("population", condition)
        for name, condition in group_filters.items()
    }
    return (
        age_sex_df.filter(
            f"{is_in('sex', [TOTAL, WOMEN])} AND NOT {is_district('code_insee')}"
        )
        .groupBy(*aliased_columns(code_commune="code_insee"), "year")
        .agg(
            *aliased_columns(
                population_total=sum_where("population", is_total), **population_sums
            )
        )
        .filter("population_total > 0")
        .withColumns(
            exprs(
                **{
                    name: rounded_ratio(f"{name} * 100BD", "population_total", 2)
                    for name in group_filters
                }
            )
        )
    )
