"""Test approximate algorithms and ML models against error bounds rather than exact results."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, median_low

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketlens.analytics import distributions, segments, valuation
from marketlens.bronze.inspection import estimate_distinct_keys
from marketlens.catalog import SALES
from marketlens.queries import analysis, raw
from tests.support.brute_force import compute_trimmed_stats
from tests.support.comparison import expected_table, sorted_rows
from tests.support.rows import frame


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return str(request.getfixturevalue(request.param))


def group_values_by(rows: list[dict], column: str, *keys: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row[column])
    return groups


def city_sales(folder: str) -> list[dict]:
    return [
        row
        for row in expected_table("single_dwelling_sales", folder).to_pylist()
        if row["city"] and row["year"]
    ]


def rank_error(values: list[float], estimate: float, target_rank: int) -> int:
    """Return the distance from the 1-based target rank to the nearest rank of the estimate."""
    sorted_values = sorted(values)
    assert estimate in sorted_values
    return max(
        bisect_left(sorted_values, estimate) + 1 - target_rank,
        target_rank - bisect_right(sorted_values, estimate),
        0,
    )


def test_approx_medians_are_exact_for_small_cities(spark, folder):
    sales = city_sales(folder)
    prices, surfaces = (
        group_values_by(sales, column, "city", "year")
        for column in ("prix_m2", "surface_reelle_bati")
    )
    expected = [
        (*key, len(prices[key]), median_low(prices[key]), median_low(surfaces[key]))
        for key in sorted(prices)
    ]
    assert sorted_rows(analysis.approx_city_medians(spark, folder)) == expected


@pytest.mark.parametrize("size", [4_998, 4_999, 200_000])
def test_approx_median_is_within_error_bound_for_large_city(spark, size):
    sales_df = spark.range(1, size + 1).repartition(16)
    columns = (
        "'75115' AS code_commune",
        "2024 AS year",
        "double(id) AS prix_m2",
        "50D AS surface_reelle_bati",
    )
    estimate = distributions.estimated_city_medians(
        sales_df.selectExpr(*columns)
    ).first()
    assert abs(estimate.prix_m2_median - math.ceil(size / 2)) <= size / 5_000


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sales = expected_table("sales_silver", folder).to_pylist()
    department_prices = group_values_by(
        [row for row in sales if row["code_departement"]],
        "prix_m2",
        "code_departement",
        "type_local",
    )
    groups = {("department", *key): prices for key, prices in department_prices.items()}
    groups |= {
        ("country", None, *key): prices
        for key, prices in group_values_by(sales, "prix_m2", "type_local").items()
    }
    actual = sorted_rows(analysis.approx_price_quantiles(spark, folder))
    assert {row[:4] for row in actual} == {
        (*key, p) for key in groups for p in (1, 10, 25, 50, 75, 90, 99)
    }
    for *key, percentile, n, price in actual:
        assert n == len(groups[tuple(key)])
        assert (
            rank_error(groups[tuple(key)], price, math.ceil(n * percentile / 100))
            <= 1 + n / 200
        )


def test_approx_distinct_counts_are_within_error_bound(spark, folder):
    rows = pq.read_table(f"{folder}/mutations.parquet").to_pylist()
    scopes = {
        "file": ("file_year", "file_departement"),
        "year": ("file_year",),
        "all": (),
    }
    actual = raw.approx_distinct_keys(spark, folder).collect()
    for scope, keys in scopes.items():
        estimates = {
            tuple(row[key] for key in keys): row for row in actual if row.scope == scope
        }
        for id_column, estimate_column in (
            ("id_mutation", "nb_mutations"),
            ("id_parcelle", "nb_parcels"),
        ):
            groups = group_values_by(rows, id_column, *keys)
            assert estimates.keys() == groups.keys()
            for key, ids in groups.items():
                assert estimates[key].nb_rows == len(ids)
                assert estimates[key][estimate_column] == pytest.approx(
                    len(set(filter(None, ids))), rel=0.05, abs=3
                )


def test_high_cardinality_keys_are_deduplicated_across_files(spark):
    file_columns = "int(id % 3) AS file_year", "'01' AS file_departement"
    columns = *file_columns, "string(id div 3) AS id_mutation", "'' AS id_parcelle"
    overall = (
        estimate_distinct_keys(spark.range(600_000).selectExpr(*columns))
        .where("scope = 'all'")
        .first()
    )
    assert (overall.nb_mutations, overall.nb_parcels) == (
        pytest.approx(200_000, rel=0.05),
        0,
    )


def test_outlier_trimming_matches_brute_force(spark, folder):
    expected = []
    for key, prices in sorted(
        group_values_by(city_sales(folder), "prix_m2", "city", "year").items()
    ):
        n, nb_kept, passes, low, high, total = compute_trimmed_stats(
            [round(price * 100) for price in prices]
        )
        expected.append(
            (
                *key,
                n,
                nb_kept,
                passes,
                low / 100,
                high / 100,
                pytest.approx(total / nb_kept / 100),
            )
        )
    assert sorted_rows(analysis.price_outlier_trimming(spark, folder)) == expected


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, folder, tmp_path
):
    profiles = expected_table("city_profiles", folder)
    assignments = dict(
        sorted_rows(
            segments.segment_cities(spark.createDataFrame(profiles), str(tmp_path))
        )
    )

    cities = (
        profiles.to_pandas()
        .dropna(subset=["revenu_median", "pct_moins25"])
        .query("population > 0")
    )
    cities = cities.sort_values(["prix_m2_median", "code_commune"])
    assert set(assignments) == set(cities.code_commune)
    columns = (
        np.log(cities.prix_m2_median),
        cities.revenu_median,
        cities.pct_moins25,
        cities.pct_65plus,
    )
    points = np.column_stack([*columns, np.log(cities.population)])
    points, labels = (points - points.mean(0)) / points.std(0), cities.code_commune.map(
        assignments
    ).to_numpy()
    assert set(labels) == set(range(6))
    distances = np.array(
        [((points - points[labels == label].mean(0)) ** 2).sum(1) for label in range(6)]
    )
    assert (distances.argmin(0) == labels).mean() >= 0.95
    price_buckets = np.arange(len(points)) * 6 // len(points)
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= 0.85 * within_cluster_sum_of_squares(points, price_buckets)

    sample_features_df = segments.city_features(
        spark.createDataFrame(profiles.slice(0, 20))
    )
    assert (
        dict(
            sorted_rows(
                segments.SegmentModel.load(spark, str(tmp_path)).assign(
                    sample_features_df
                )
            )
        ).items()
        <= assignments.items()
    )


def test_price_model_outperforms_department_median_baseline(spark, folder, tmp_path):
    sales = expected_table("sales_silver", folder)
    predictions = valuation.predict_latest_year(
        spark.createDataFrame(sales), str(tmp_path)
    ).collect()

    dated_sales = [row for row in sales.to_pylist() if row["year"]]
    latest_year = max(row["year"] for row in dated_sales)
    training = [row for row in dated_sales if row["year"] < latest_year]
    holdout = [row for row in dated_sales if row["year"] == latest_year]
    department_prices = group_values_by(training, "prix_m2", "code_departement")
    department_medians = {
        code: median_low(prices)
        for (code,), prices in department_prices.items()
        if code
    }
    national_median = median_low(row["prix_m2"] for row in training)
    baseline_error = fmean(
        abs(
            math.log(
                department_medians.get(row["code_departement"], national_median)
                / row["prix_m2"]
            )
        )
        for row in holdout
    )
    model_error = fmean(
        abs(math.log(row.predicted_prix_m2 / row.actual_prix_m2)) for row in predictions
    )

    assert sorted(row.id_mutation for row in predictions) == sorted(
        row["id_mutation"] for row in holdout
    )
    assert model_error < baseline_error
    metrics = json.loads((tmp_path / "evaluation.json").read_text())
    assert metrics == pytest.approx(
        {
            "nb_sales": len(holdout),
            "model_error": model_error,
            "baseline_error": baseline_error,
        }
    )


def test_price_model_has_no_holdout_leakage_and_handles_unknown_locations(
    spark, tmp_path
):
    def predict_price(model_name: str, *rows: dict) -> float | None:
        return valuation.predict_latest_year(
            frame(spark, SALES.ddl, rows), f"{tmp_path}/{model_name}"
        ).first()[2]

    training_sale = {
        "id_mutation": "a",
        "year": 2023,
        "code_commune": "01053",
        "code_departement": "01",
        "prix_m2": 2_000.0,
    }
    cheap_sale, expensive_sale = (
        {"id_mutation": "b", "year": 2024, "prix_m2": price}
        for price in (600.0, 19_000.0)
    )
    assert (
        predict_price("cheap", training_sale, cheap_sale)
        == predict_price("dear", training_sale, expensive_sale)
        == pytest.approx(2_000)
    )
    assert predict_price("untrained", expensive_sale) is None


def test_fit_raises_on_empty_cluster_unless_too_few_distinct_cities(spark, monkeypatch):
    features_df = spark.range(9).selectExpr(
        "string(id) AS code_commune", *(f"id % 2D AS {x}" for x in segments.FEATURES)
    )
    assert (
        len(
            set(
                dict(
                    sorted_rows(
                        segments.SegmentModel.fit(features_df).assign(features_df)
                    )
                ).values()
            )
        )
        == 2
    )
    monkeypatch.setattr(segments, "MAX_STARTS", 1)
    monkeypatch.setattr("pyspark.ml.clustering.KMeansSummary.clusterSizes", [9, 0])
    with pytest.raises(RuntimeError, match="empty"):
        segments.SegmentModel.fit(features_df)
