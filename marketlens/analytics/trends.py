"""Price trends: momentum, year-on-year comparisons, linear forecasts and class transitions.

These functions read the serving tables, which have at most one row per city and month, so window
partitions are bounded by the number of periods, regardless of sales volume.
"""

from pyspark.sql import DataFrame

from marketlens.functions.rounding import gap_pct, to_hundredths, rounded_ratio
from marketlens.functions.sql import case, exprs, aliased_columns, only_if
from marketlens.operators.ranking import top_per_key

MOMENTUM_POINTS = 12
MIN_FITTED_YEARS = 3

CITY_WINDOW = "OVER (PARTITION BY code_commune)"
CITY_YEAR_WINDOW = "OVER (PARTITION BY code_commune ORDER BY year)"


def momentum(monthly_prices: DataFrame) -> DataFrame:
    """Return each city's latest price and its percentage change over the last two and last twelve months with sales."""
    recent_months = top_per_key(
        monthly_prices,
        ["code_commune"],
        ["year DESC", "month DESC"],
        MOMENTUM_POINTS,
        "age",
    )
    last_price = "min_by(prix_m2_median, age)"
    previous_price = f"max({only_if('age = 2', 'prix_m2_median')})"
    first_price = f"max_by(prix_m2_median, {only_if('age > 1', 'age')})"
    return recent_months.groupBy("code_commune").agg(
        *aliased_columns(
            last_year="min_by(year, age)",
            last_month="min_by(month, age)",
            last_price=last_price,
            change_last_pct=f"100 * ({last_price} - {previous_price}) / {previous_price}",
            nb_points="max(age)",
            change_12_pct=gap_pct(last_price, first_price),
        )
    )


def monthly_bars(monthly_prices: DataFrame) -> DataFrame:
    """Return twelve rows per city, comparing monthly prices across its two most recent years with sales."""
    return (
        monthly_prices.groupBy("code_commune", "year")
        .agg(
            *aliased_columns(
                prices="map_from_entries(collect_list(struct(month, prix_m2_median)))"
            )
        )
        .withColumns(
            exprs(
                previous=f"lag(struct(year, prices)) {CITY_YEAR_WINDOW}",
                next_year=f"lead(year) {CITY_YEAR_WINDOW}",
            )
        )
        .filter("next_year IS NULL")
        .withColumns(exprs(month="explode(sequence(1, 12))"))
        .selectExpr(
            "code_commune",
            "month",
            "year AS current_year",
            "previous.year AS previous_year",
            "try_element_at(prices, month) AS current_price",
            "try_element_at(previous.prices, month) AS previous_price",
        )
    )


def _with_regression_sums(metrics: DataFrame, training_filter: str) -> DataFrame:
    """Add `x`, the offset from the city's latest year, and the least-squares sums over its rows matching `training_filter`.

    The sums are integers (prices are in cents), so a forecast can be rounded exactly.
    """
    points = metrics.withColumns(
        exprs(
            x=f"bigint(year - max(year) {CITY_WINDOW})",
            y=to_hundredths("prix_m2_median"),
        )
    )
    terms = {"n": "1", "sum_x": "x", "sum_y": "y", "sum_xx": "x * x", "sum_xy": "x * y"}
    sums = {
        name: f"cast(sum({only_if(training_filter, term)}) {CITY_WINDOW} AS decimal(18))"
        for name, term in terms.items()
    }
    return points.withColumns(exprs(**sums))


def _projection(x: str) -> str:
    """Build a SQL expression for the regression line at `x`, rounded to whole euros and floored at zero."""
    slope_denominator = "(n * sum_xx - sum_x * sum_x)"
    slope_numerator = "(n * sum_xy - sum_x * sum_y)"
    price_euros = rounded_ratio(
        f"sum_y * {slope_denominator} + {slope_numerator} * (n * {x} - sum_x)",
        f"n * {slope_denominator} * 100",
    )
    return f"greatest({price_euros}, 0)"


def forecast(metrics: DataFrame, horizon: int = 3) -> DataFrame:
    """Return each city's yearly prices, plus a `horizon`-year linear forecast if it has at least three years of data.

    The last historical year repeats its price as a forecast, so that the two series connect on a chart.
    """
    is_forecast_origin = f"x = 0 AND n >= {MIN_FITTED_YEARS}"
    return (
        _with_regression_sums(metrics, "true")
        .withColumns(
            exprs(
                ahead=f"explode(sequence(0, if({is_forecast_origin}, {horizon:d}, 0)))"
            )
        )
        .select(
            "code_commune",
            *aliased_columns(
                year="year + ahead",
                kind="if(ahead = 0, 'history', 'forecast')",
                **{
                    name: only_if("ahead = 0", name)
                    for name in ("prix_m2_median", "nb_transactions")
                },
                forecast=case(
                    {
                        "ahead > 0": _projection("ahead"),
                        is_forecast_origin: "prix_m2_median",
                    }
                ),
            ),
        )
    )


def backtest(metrics: DataFrame) -> DataFrame:
    """Forecast each city's latest year from earlier years and compare against a naive previous-price baseline."""

    def absolute_error(prediction_column: str) -> str:
        return (
            f"abs({to_hundredths(prediction_column)} - {to_hundredths('actual_price')})"
        )

    result_columns = aliased_columns(
        nb_years="int(n)", actual_price="prix_m2_median", forecast=_projection("0")
    )
    return (
        _with_regression_sums(metrics, "x < 0")
        .withColumns(exprs(naive_price=f"lag(prix_m2_median) {CITY_YEAR_WINDOW}"))
        .filter(f"x = 0 AND n >= {MIN_FITTED_YEARS}")
        .select("code_commune", "year", *result_columns, "naive_price")
        .withColumns(
            exprs(
                trend_wins=f"{absolute_error('forecast')} < {absolute_error('naive_price')}"
            )
        )
    )


def affordability_transitions(metrics: DataFrame) -> DataFrame:
    """Compute city count, population and mean price ratio for each year-on-year affordability class transition."""
    return (
        metrics.withColumns(
            exprs(
                earlier=f"lag(struct(year, affordability_class, prix_m2_median)) {CITY_YEAR_WINDOW}"
            )
        )
        .withColumns(
            exprs(
                class_before="earlier.affordability_class",
                class_after="affordability_class",
            )
        )
        .filter(
            "earlier.year = year - 1 AND class_before IS NOT NULL AND class_after IS NOT NULL"
        )
        .groupBy("year", "class_before", "class_after")
        .agg(
            *aliased_columns(
                nb_cities="count(*)",
                population="sum(coalesce(population, 0))",
                mean_price_ratio="avg(prix_m2_median / earlier.prix_m2_median)",
            )
        )
    )
