"""A yearly mix-adjusted price index, unaffected by shifts in sales volume between communes or dwelling types."""

from pyspark.sql import DataFrame

from marketlens.functions.sql import exprs, aliased_columns, only_if, struct
from marketlens.operators.medians import lower_medians

STRATUM = ("code_commune", "type_local")
SALE_COLUMNS = ("code_departement", *STRATUM, "year", "prix_m2")
BASE_LEVEL = 100


def constant_mix_index(sales: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres index per department and nationally (with a null department code).

    Each year is compared with the area's previous year with sales, using the strata with sales in both years,
    weighted by the earlier year's volumes. If a year has no such stratum, the index is null from that year on.
    """
    valid_sales = sales.filter("year IS NOT NULL AND code_commune IS NOT NULL")
    area_sales = valid_sales.withColumns(
        exprs(area="explode(array_distinct(array(code_departement, NULL)))")
    )
    strata = lower_medians(
        area_sales, ["area", *STRATUM, "year"], {"price": "prix_m2"}, "nb_sales"
    )
    previous_stats = f"lag({struct('year', 'price', 'nb_sales')}) OVER (PARTITION BY area, {', '.join(STRATUM)} ORDER BY year)"
    baskets = (
        strata.withColumns(exprs(before=previous_stats))
        .groupBy("area", "year", *aliased_columns(since="before.year"))
        .agg(
            *aliased_columns(
                nb_sales="sum(nb_sales)",
                nb_strata="count(*)",
                cost_now="sum(before.nb_sales * price)",
                cost_before="sum(before.nb_sales * before.price)",
            )
        )
    )
    previous_year = "max(year) OVER (PARTITION BY area ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    link_totals = {
        name: f"sum({only_if('is_link', name)})"
        for name in ("nb_strata", "cost_now", "cost_before")
    }
    yearly_ratios = (
        baskets.withColumns(exprs(is_link=f"since = {previous_year}"))
        .groupBy("area", "year")
        .agg(
            *aliased_columns(
                nb_transactions="sum(nb_sales)",
                nb_strata=f"coalesce({link_totals['nb_strata']}, 0)",
                price_ratio=f"{link_totals['cost_now']} / {link_totals['cost_before']}",
            )
        )
    )
    chained = yearly_ratios.withColumns(
        exprs(
            links="collect_list(struct(price_ratio)) OVER (PARTITION BY area ORDER BY year)"
        )
    )
    index_level = f"aggregate(slice(links, 2, size(links)), {BASE_LEVEL}D, (level, link) -> level * link.price_ratio)"
    return chained.select(
        *aliased_columns(
            scope="nvl2(area, 'department', 'country')", code_departement="area"
        ),
        *yearly_ratios.columns[1:],
        *aliased_columns(price_index=index_level),
    )
