"""Tests for the comparable sales search on a synthetic city with highly skewed density."""

from datetime import date, timedelta
from random import Random

import pytest

from marketlens.analytics import comparables
from marketlens.silver.sales import clean_sales
from tests.support.comparison import assert_matches_sql
from tests.support.rows import make_sale
from tests.support.shuffles import measure_shuffle_bytes


def city(nb_sales: int) -> list[dict]:
    rng, rows = Random(5), []
    for i in range(nb_sales):
        stddev = rng.choice([0, 0.0005, 0.005, 0.02, 0.2])
        sale_date = date(2023, 1, 1) + timedelta(rng.randrange(800))
        position = {
            "longitude": f"{rng.gauss(5.2, stddev):.6f}",
            "latitude": f"{rng.gauss(46.2, stddev):.6f}",
        }
        rows.append(
            make_sale(
                str(i),
                date_mutation=str(sale_date),
                valeur_fonciere=str(60_000 + i),
                **position,
            )
        )
    return rows


def test_shuffle_size_is_bounded_in_dense_city(spark, source):
    raw = source(mutations=city(4000))
    sales_df = clean_sales(raw.transactions(), comparables.SALE_COLUMNS)
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: comparables.comparable_sales(sales_df).toArrow()
    )
    assert_matches_sql(result, "comparable_sales", raw.folder)
    assert shuffle_bytes < 450 * 4000


def test_sales_are_shuffled_once_when_each_tile_fits_in_one_task(
    spark, source, as_on_a_cluster
):
    raw = source(mutations=city(4000))
    sales_df = clean_sales(
        raw.transactions(), comparables.SALE_COLUMNS
    ).localCheckpoint()
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: comparables.comparable_sales(sales_df).toArrow()
    )
    assert len(result) == 4000 and shuffle_bytes < 80 * 4000


def test_finds_comparables_across_small_large_and_skewed_tile_boundaries(
    source, monkeypatch
):
    monkeypatch.setattr(comparables, "MAX_TILE_SALES", 600)
    rng, rows = Random(7), city(900)
    for i in range(2500):
        sale_date = date(2020, 1, 1) + timedelta(rng.randrange(2200))
        lon = rng.gauss(5.2, 0.7)
        rows.append(
            make_sale(
                f"road {i}",
                date_mutation=str(sale_date),
                longitude=f"{lon:.6f}",
                latitude="46.2",
            )
        )
    raw = source(mutations=rows)
    assert_matches_sql(
        comparables.comparable_sales(clean_sales(raw.transactions())),
        "comparable_sales",
        raw.folder,
    )


@pytest.mark.parametrize("max_tile_sales", [1000, 30, 15])
def test_null_and_duplicate_handling_is_independent_of_tile_limit(
    spark, monkeypatch, max_tile_sales
):
    monkeypatch.setattr(comparables, "MAX_TILE_SALES", max_tile_sales)
    monday = date(2024, 6, 3)
    tuesday = date(2024, 6, 4)
    earlier_sales = [
        (f"{i:02}", "Maison", monday, 5.2, 46.2, 1000.0 + i) for i in range(20)
    ]
    later_sales = [
        (sale_id, "Maison", tuesday, 5.2, 46.2, 2004.0)
        for sale_id in ("twice", "twice", None)
    ]
    missing_type = [
        ("untyped", None, sale_date, 5.2, 46.2, 900.0)
        for sale_date in (monday, tuesday)
    ]
    missing_date_or_location = [
        ("undated", "Maison", None, 5.2, 46.2, 900.0),
        ("nowhere", "Maison", monday, None, 46.2, 900.0),
    ]
    ddl = "id_mutation string, type_local string, date_mutation date, longitude double, latitude double, prix_m2 double"
    result_df = comparables.comparable_sales(
        spark.createDataFrame(
            [
                *later_sales,
                *missing_type,
                *missing_date_or_location,
                *earlier_sales[::-1],
            ],
            ddl,
        )
    )
    expected_unmatched = [
        (row[0], [], 0, None, None, None) for row in (*earlier_sales, *missing_type)
    ]
    expected_matched = [
        (row[0], ["00", "01", "02", "03", "04"], 5, 0, 1002.0, 2.0)
        for row in later_sales
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        [*expected_unmatched, *expected_matched], key=str
    )


def test_finds_exact_nearest_neighbours_in_skewed_tiles(source, monkeypatch):
    monkeypatch.setattr(comparables, "MAX_TILE_SALES", 150)
    raw = source(mutations=city(1500))
    assert_matches_sql(
        comparables.comparable_sales(clean_sales(raw.transactions())),
        "comparable_sales",
        raw.folder,
    )
