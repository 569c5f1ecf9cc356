"""Tests that buyer matching results do not depend on partitioning."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from marketlens.analytics import buyers, score_matrix
from marketlens.operators.joins import salted_join
from marketlens.operators.tiles import reduce_tiles
from marketlens.sources.raw import RawSource
from tests.support.comparison import assert_matches_sql, expected_table


@pytest.mark.parametrize(
    ("job", "market", "statement"),
    [
        (buyers.recommendations, "city_profiles", "buyer_recommendations"),
        (buyers.department_scores, "city_profiles", "buyer_department_scores"),
        (buyers.affordable_sales, "sales_silver", "buyer_affordable_sales"),
    ],
)
def test_matches_sql_with_small_tiles_and_salt_buckets(
    spark, awkward_folder, as_on_a_cluster, monkeypatch, job, market, statement
):
    monkeypatch.setattr(buyers, "reduce_tiles", partial(reduce_tiles, tile=(25, 20)))
    monkeypatch.setattr(buyers, "salted_join", partial(salted_join, rows_per_slice=5))
    monkeypatch.setattr(score_matrix, "BLOCK_CITIES", 2)
    buyers_df = (
        RawSource(spark, str(awkward_folder))
        .table("buyer_profiles")
        .repartition(6, "buyer_id")
    )
    market_df = spark.createDataFrame(expected_table(market, awkward_folder))
    assert_matches_sql(job(buyers_df, market_df), statement, awkward_folder)


def test_dominated_city_pruning_matches_brute_force():
    rng = np.random.default_rng(0)
    prices = rng.integers(1, 9, 500)
    offers = rng.random((500, 1))
    sub_scores = rng.choice([0, 0.5, 1, np.nan], (500, 2))
    codes = [f"{i:05}" for i in range(500)]
    cities = pa.record_batch(
        {
            "code_commune": codes,
            "price": prices,
            "sub_scores": [*sub_scores],
            "offers": [*offers],
        }
    )

    def dominates(i: int, j: int) -> bool:
        scores_no_worse = (sub_scores[i] >= sub_scores[j]) | (
            np.isnan(sub_scores[i]) & np.isnan(sub_scores[j])
        )
        return (
            prices[i] <= prices[j]
            and offers[i, 0] >= offers[j, 0]
            and scores_no_worse.all()
        )

    expected = [
        codes[j] for j in range(500) if sum(dominates(i, j) for i in range(j)) < 3
    ]
    assert (
        score_matrix.contenders(cities[::-1], 3)["code_commune"].to_pylist() == expected
        and len(expected) < 250
    )
