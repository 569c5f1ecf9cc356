"""A hedonic model of the price per square metre.

    ln(price) = location level + slopes * dwelling and sale date features

The slopes are fitted by ridge regression on within-commune variation, so that expensive locations
with small flats don't bias them. A location's level (its intercept) is the median residual, which
is robust to outliers. Communes with few sales are shrunk towards their department's level, with
the amount of shrinkage estimated from the data. Fitting takes two passes.
"""

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketlens.functions.rounding import clamp
from marketlens.functions.sql import exprs, literal, aliased_columns, only_if
from marketlens.operators.joins import lookup_join
from marketlens.operators.medians import lower_medians
from marketlens.session import run_concurrently
from marketlens.silver.sales import IS_HOUSE, MAX_PRICE_M2, MIN_PRICE_M2
from marketlens.storage import files
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import FolderStore, Table

log = logging.getLogger(__name__)

SALE_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "year",
    "code_commune",
    "code_departement",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "prix_m2",
)
_LOG_SIZE = f"ln({clamp('coalesce(surface_reelle_bati, 70)', 10, 1000)} / 70)"
# Every feature is bounded so that a single outlier can't distort the fit.
FEATURES = {
    "house": f"if({IS_HOUSE}, 1D, 0D)",
    "log_size": _LOG_SIZE,
    "house_log_size": f"if({IS_HOUSE}, {_LOG_SIZE}, 0D)",
    "rooms": clamp("coalesce(nombre_pieces_principales, 3) - 3", -2, 7),
    "years": clamp(
        "coalesce(datediff(date_mutation, DATE '2020-01-01'), 0) / 365.25D", -30, 30
    ),
}
# The key includes the department because a malformed commune code can appear in any department.
LOCATION_KEY = ("code_departement", "code_commune")
COMMUNE_LEVELS = Table(
    "communes",
    "code_departement string, code_commune string, commune_level double",
    LOCATION_KEY,
)
DEPARTMENT_LEVELS = Table(
    "departments",
    "code_departement string, department_level double",
    ("code_departement",),
)
RIDGE_PENALTY = 1.0
MEDIAN_ACCURACY = 1_000
# grouping_id() values of the department and national rows in a rollup over LOCATION_KEY.
DEPARTMENT, COUNTRY = 0b01, 0b11


def _linear_predictor(slopes: list[float], features: Iterable[str]) -> str:
    return f"({' + '.join(f'{literal(slope)} * {feature}' for slope, feature in zip(slopes, features, strict=True))})"


def _level_literal(level: float | None) -> str:
    return "double(NULL)" if level is None else literal(level)


@dataclass(frozen=True)
class PriceModel:
    """A fitted model saved in a folder. With an empty training set, `national_level` is None and predictions are null."""

    store: FolderStore
    slopes: list[float]
    national_level: float | None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            FolderStore(spark, folder), **files.read_json(spark, f"{folder}/model.json")
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_prix_m2`. Unseen communes fall back to the department level, then the national level."""
        sales_with_levels = sales
        for level_table in (COMMUNE_LEVELS, DEPARTMENT_LEVELS):
            sales_with_levels = lookup_join(
                sales_with_levels, self.store.read(level_table), level_table.key, "left"
            )
        level = f"coalesce(commune_level, department_level, {_level_literal(self.national_level)})"
        log_price = f"{level} + {_linear_predictor(self.slopes, FEATURES.values())}"
        price = (
            f"exp({clamp(log_price, math.log(MIN_PRICE_M2), math.log(MAX_PRICE_M2))})"
        )
        return sales_with_levels.select(
            *sales.columns,
            *aliased_columns(predicted_prix_m2=only_if(f"{level} IS NOT NULL", price)),
        )


def _fit_slopes(sales: DataFrame) -> tuple[list[float], float]:
    """Return the fitted slopes and the within-commune residual variance of the log price."""
    variables = {**FEATURES, "log_price": "ln(prix_m2)"}
    pairs = list(combinations_with_replacement(variables, 2))
    scatter_terms = {
        f"{a}_by_{b}": f"sum({a} * {b}) - sum({a}) * sum({b}) / count(*)"
        for a, b in pairs
    }
    commune_stats = (
        sales.withColumns(exprs(**variables))
        .groupBy(*LOCATION_KEY)
        .agg(*aliased_columns(n="count(*)", **scatter_terms))
    )
    degrees_of_freedom, *totals = commune_stats.selectExpr(
        *(f"coalesce(sum({term}), 0)" for term in ("n - 1", *scatter_terms))
    ).first()

    upper = np.zeros((len(variables), len(variables)))
    upper[np.triu_indices(len(variables))] = totals
    scatter = upper + np.triu(upper, 1).T
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES)), scatter[:-1, -1]
    )
    explained_ss = float(slopes @ scatter[:-1, -1])
    residual_variance = max(float(scatter[-1, -1]) - explained_ss, 0.0) / max(
        degrees_of_freedom, 1
    )
    # By chance alone, each feature adds one residual variance to the explained sum of squares; shrink the slopes by that share.
    shrinkage_factor = (
        max(1 - len(FEATURES) * residual_variance / explained_ss, 0.0)
        if explained_ss > 0
        else 0.0
    )
    return (slopes * shrinkage_factor).tolist(), residual_variance


def fit(sales: DataFrame, folder: str) -> None:
    """Fit the model and save it in a new folder. `sales` is read twice and should be stored or checkpointed."""
    spark = sales.sparkSession
    store = FolderStore(sales.sparkSession, folder)
    slopes, residual_variance = _fit_slopes(sales)
    median_residual = f"percentile_approx(ln(prix_m2) - {_linear_predictor(slopes, FEATURES.values())}, 0.5, {MEDIAN_ACCURACY})"
    levels = materialize(
        sales.rollup(*LOCATION_KEY).agg(
            *aliased_columns(area="grouping_id()", n="count(*)", level=median_residual)
        )
    )
    departments = levels.filter(
        f"area = {DEPARTMENT} AND code_departement IS NOT NULL"
    ).selectExpr("code_departement", "level AS department_level")
    communes = (
        levels.filter("code_commune IS NOT NULL")
        .join(departments, "code_departement")
        .withColumns(
            exprs(
                gap="level - department_level",
                noise=f"{literal(residual_variance)} / n",
            )
        )
    )
    # Estimate the between-commune variance: mean squared deviation from the department level, minus sampling variance.
    between_variance = communes.selectExpr(
        "greatest(avg(gap * gap - noise), 0)"
    ).scalar()
    shrunk_levels = communes.withColumn("signal", between_variance).withColumns(
        exprs(
            commune_level="level - gap * coalesce(try_divide(noise, noise + signal), 0)"
        )
    )
    national_row, *_ = run_concurrently(
        spark,
        [
            levels.filter(f"area = {COUNTRY}").head,
            lambda: store.write(DEPARTMENT_LEVELS, departments),
            lambda: store.write(COMMUNE_LEVELS, shrunk_levels),
        ],
    )
    files.write_json(
        spark,
        f"{folder}/model.json",
        {"slopes": slopes, "national_level": national_row and national_row.level},
    )


def baseline_prices(training_sales: DataFrame) -> DataFrame:
    """Return each department's median price as `guess`, plus the national median in a row with a null department."""
    exploded_sales = training_sales.withColumns(
        exprs(code_departement="explode(array_distinct(array(code_departement, NULL)))")
    )
    return lower_medians(
        exploded_sales, ["code_departement"], {"guess": "prix_m2"}, "n"
    )


def compute_holdout_errors(
    predictions: DataFrame, baseline: DataFrame
) -> dict[str, float | None]:
    """Compute the mean absolute log error of the model and of the department-median baseline."""
    national_median = (
        baseline.filter("code_departement IS NULL").select("guess").scalar()
    )
    with_baseline = lookup_join(
        predictions, baseline, ["code_departement"], "left"
    ).withColumn("national", national_median)
    errors = aliased_columns(
        nb_sales="count(*)",
        model_error="avg(abs(ln(predicted_prix_m2 / prix_m2)))",
        baseline_error="avg(abs(ln(coalesce(guess, national) / prix_m2)))",
    )
    return with_baseline.agg(*errors).first().asDict()


def predict_latest_year(sales: DataFrame, folder: str) -> DataFrame:
    """Train on earlier years and use the saved model to predict the price of every sale in the latest year.

    The model and its `evaluation.json` are written to `folder`, which must be new.
    """
    spark, year = sales.sparkSession, col("year")
    sales = materialize(sales.select(*SALE_COLUMNS))
    latest_year = lit(sales.agg(F.max(year)).first()[0]).cast("int")
    training_sales = sales.filter(year < latest_year)
    holdout_sales = sales.filter(year == latest_year)
    _, baseline = run_concurrently(
        spark,
        [
            lambda: fit(training_sales, folder),
            lambda: materialize(baseline_prices(training_sales)),
        ],
    )
    predictions = PriceModel.load(spark, folder).predict(holdout_sales)
    errors = compute_holdout_errors(predictions, baseline)
    files.write_json(spark, f"{folder}/evaluation.json", errors)
    log.info("price model on the latest year: %s", errors)
    return predictions.selectExpr(
        "id_mutation", "prix_m2 AS actual_prix_m2", "predicted_prix_m2"
    )
