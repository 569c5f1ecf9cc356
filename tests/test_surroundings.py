"""Test radius price statistics in dense urban areas, where each sale is within range of many cities."""

from random import Random
from statistics import fmean, median_low

import pytest

from marketlens.analytics import surroundings
from tests.support.brute_force import great_circle_km
from tests.support.rows import frame
from tests.support.shuffles import measure_shuffle_bytes

CITIES_DDL = "code_commune string, longitude double, latitude double"
SALES_DDL = "year int, type_local string, surface_reelle_bati double, prix_m2 double, longitude double, latitude double"


def generate_urban_area(
    num_cities: int, num_sales: int
) -> tuple[list[tuple], list[tuple]]:
    rng = Random(3)
    locations = [
        (rng.gauss(5.2, 0.06), rng.gauss(46.2, 0.04)) for _ in range(num_sales)
    ]
    property_types = ["Maison", "Maison", None, None, "Appartement"]
    sales = [
        (
            2024,
            rng.choice(property_types),
            50.0,
            rng.randrange(8000, 12000) / 4,
            *location,
        )
        for location in locations
    ]
    return [
        (str(i), *location) for i, location in enumerate(locations[:num_cities])
    ], sales


def found(spark, cities: list[tuple], sales: list[tuple]) -> dict:
    rows = surroundings.radius_prices(
        frame(spark, CITIES_DDL, cities), frame(spark, SALES_DDL, sales)
    ).collect()
    price_stats = {(row.code_commune, row.type_local): row[-3:] for row in rows}
    assert len(price_stats) == len(rows)
    return price_stats


def expected(cities: list[tuple], sales: list[tuple]) -> dict:
    prices_by_group = {}
    for code, *centre in cities:
        for _, property_type, _, price, *location in sales:
            if great_circle_km(*centre, *location) <= 10:
                prices_by_group.setdefault((code, property_type), []).append(price)
    return {
        key: (len(prices), median_low(prices), pytest.approx(fmean(prices)))
        for key, prices in prices_by_group.items()
    }


def test_sale_city_pairs_are_not_shuffled(spark):
    cities, sales = generate_urban_area(200, 2000)
    price_stats, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: found(spark, cities, sales)
    )
    assert price_stats == expected(cities, sales)
    assert shuffle_bytes < 300 * len(sales)


def test_radius_prices_are_exact_with_skewed_tiles_and_duplicate_city_codes(
    spark, monkeypatch
):
    monkeypatch.setattr(surroundings, "MAX_GROUP_SALES", 300)
    cities, sales = generate_urban_area(20, 1000)
    cities += [("0", 5.25, 46.2), (None, 5.2, 46.25)]
    assert found(spark, cities, sales) == expected(cities, sales)
