"""Test sale-level analyses on hand-written cases and a synthetic high-density city."""

from datetime import date, timedelta
from random import Random

import pytest

from marketlens import catalog
from marketlens.analytics import comparisons, resales
from marketlens.analytics.comparables import comparable_sales
from marketlens.analytics.price_index import constant_mix_index
from marketlens.analytics.surroundings import radius_prices
from marketlens.functions.rounding import rounded_ratio
from marketlens.quality.consistency import amenity_double_counts, misplaced_sales
from marketlens.silver.sales import clean_sales
from tests.support.comparison import assert_matches_sql, sorted_rows
from tests.support.rows import evaluate_expression, frame, make_raw_df, make_sale

METRES_PER_DEGREE = 111_194.93


@pytest.fixture
def cleaned(spark):
    return lambda rows, columns=None: clean_sales(
        make_raw_df(spark, "mutations", rows), columns
    )


def north(metres: float) -> dict:
    return {"latitude": f"{46.2 + metres / METRES_PER_DEGREE:.9f}"}


def test_resales_match_only_same_property(cleaned):
    def make_sale_pair(
        parcel: str, property_type: str = "Maison", **resale_overrides
    ) -> list[dict]:
        property_fields = {
            "id_parcelle": parcel,
            "type_local": property_type,
            "adresse_numero": "1",
            "adresse_nom_voie": "Rue Haute",
        }
        resale_fields = {
            **property_fields,
            "date_mutation": "2024-01-01",
            "valeur_fonciere": "292820",
            **resale_overrides,
        }
        return [
            make_sale(f"{parcel} 1", **property_fields, date_mutation="2020-01-01"),
            make_sale(f"{parcel} 2", **resale_fields),
        ]

    rows = [
        *make_sale_pair("resold", adresse_nom_voie=" RUE HAUTE"),
        *make_sale_pair("two houses", surface_reelle_bati="60"),
        *make_sale_pair("two flats", "Appartement", nombre_pieces_principales="2"),
        *make_sale_pair("two entrances", "Appartement", adresse_numero="3"),
        *make_sale_pair("flipped", date_mutation="2020-03-01"),
    ]
    assert sorted_rows(resales.resale_growth(cleaned(rows, resales.SALE_COLUMNS))) == [
        ("01", 2020, 6, 0, None, None),
        ("01", 2024, 4, 1, 10, 1461),
    ]


def test_flags_only_misplaced_sales_even_in_small_communes(cleaned):
    swapped = {"longitude": "46.2", "latitude": "5.2"}
    distant = {"longitude": "2.3", "latitude": "48.8"}
    commune_coords = {
        "01001": [{}, swapped],
        "01002": [{}, swapped, swapped],
        "01003": [{}, distant],
        "01004": [{}],
    }
    rows = [
        make_sale(f"{code} {i}", code_commune=code, **xy)
        for code in commune_coords
        for i, xy in enumerate(commune_coords[code])
    ]
    assert sorted_rows(
        misplaced_sales(cleaned(rows)).select("id_mutation", "swapped")
    ) == [
        ("01001 1", True),
        ("01002 1", True),
        ("01002 2", True),
        ("01003 1", False),
    ]


def test_mean_of_extreme_coordinates_does_not_overflow(spark):
    mean = rounded_ratio("5.2 + x", "2", 6)
    assert evaluate_expression(spark, mean, "x bigint", [48_856_614_000_000]) == [
        pytest.approx(24_428_307_000_002.6)
    ]


def test_station_distance_band_includes_upper_bound(spark, cleaned):
    distances = {"near": 1999, "beyond": 2001, "far": 151_000}
    rows = [
        make_sale(name, valeur_fonciere=str(50_000 * len(name)), **north(metres))
        for name, metres in distances.items()
    ]
    stations_df = frame(
        spark,
        catalog.STATIONS.ddl,
        [{"code_uic": "87", "longitude": 5.2, "latitude": 46.2}],
    )
    result_df = comparisons.price_by_station_distance(
        cleaned([*rows, make_sale("unplaced", latitude="")]), stations_df
    )
    assert sorted_rows(result_df.select("distance_band", "price_ratio")) == [
        ("0-2", 1),
        ("2-5", 1.5),
        ("none", 0.75),
    ]


def test_radius_prices_filter_by_distance_regardless_of_commune(spark, cleaned):
    rows = [
        make_sale("own"),
        make_sale("across", code_commune=None, valeur_fonciere="100000", **north(2999)),
        make_sale("beyond", **north(3001)),
        make_sale("small", surface_reelle_bati="99.9", valeur_fonciere="99900"),
        make_sale("undated", date_mutation=""),
        make_sale("over the date line", longitude="-179.999", latitude="0"),
    ]
    centres = [("01053", 5.2, 46.2), ("far", 179.999, 0), ("unplaced", None, 46.2)]
    cities_df = frame(
        spark, "code_commune string, longitude double, latitude double", centres
    )
    assert sorted_rows(
        radius_prices(cities_df, cleaned(rows), 3, [100]).drop("year", "type_local")
    ) == [
        ("01053", "0-100", 1, 1000, 1000),
        ("01053", "100+", 2, 1000, 1500),
        ("far", "100+", 1, 2000, 2000),
    ]


def test_comparables_filter_by_date_distance_and_property_type(cleaned):
    def make_prior_sale(sale_id: str, days: int, metres: float, **overrides) -> dict:
        return make_sale(
            sale_id,
            date_mutation=str(date(2024, 3, 15) - timedelta(days)),
            **north(metres),
            **overrides,
        )

    in_range = (
        make_prior_sale("b", 1, 0.2),
        make_prior_sale("a", 365, 0.4, valeur_fonciere="50000"),
        make_prior_sale("edge", 9, 2000.4),
    )
    cheap_sale = make_prior_sale("cheap", 9, 10, valeur_fonciere="100000")
    out_of_range = (
        make_prior_sale("same day", 0, 0),
        make_prior_sale("old", 366, 0),
        make_prior_sale("far", 9, 2000.6),
    )
    rows = [
        make_sale("it"),
        *in_range,
        cheap_sale,
        *out_of_range,
        make_prior_sale("flat", 9, 0, type_local="Appartement"),
    ]
    assert sorted_rows(
        comparable_sales(cleaned(rows)).filter("id_mutation IN ('it', 'flat')")
    ) == [
        ("flat", (), 0, None, None, None),
        ("it", ("a", "b", "cheap", "edge"), 4, 2000, 1000, 2),
    ]


def test_expanding_search_finds_exact_nearest_neighbours_in_dense_city(
    source, as_on_a_cluster
):
    rng, rows = Random(7), []
    for i in range(2500):
        stddev = rng.choice([0, 0.0005, 0.005, 0.05])
        sale_date = date(2023, 1, 1) + timedelta(rng.randrange(500))
        coords = {
            "longitude": f"{rng.gauss(5.2, stddev):.6f}",
            "latitude": f"{rng.gauss(46.2, stddev):.6f}",
        }
        rows.append(
            make_sale(
                str(i),
                date_mutation=str(sale_date),
                valeur_fonciere=str(60_000 + i),
                **coords,
            )
        )
    raw = source(mutations=rows)
    assert_matches_sql(
        comparable_sales(clean_sales(raw.transactions())),
        "comparable_sales",
        raw.folder,
    )


def test_price_index_ignores_mix_shift_and_is_null_without_common_stratum(spark):
    sales = [
        ("a", 2020, 1000),
        ("b", 2020, 3000),
        ("a", 2022, 1000),
        *[("b", 2022, 3000)] * 3,
    ]
    sales += [("a", 2023, 2000), ("b", 2023, 3000), ("c", 2024, 900), ("c", 2025, 1800)]
    sales += [("a", None, 1), (None, 2020, 1)]
    ddl = "code_commune string, year int, prix_m2 double"
    sales_df = frame(spark, ddl, sales).selectExpr(
        "*", "'Maison' AS type_local", "string(NULL) AS code_departement"
    )
    assert [row[2:] for row in sorted_rows(constant_mix_index(sales_df))] == [
        (2020, 2, 0, None, 100),
        (2022, 4, 2, 1, 100),
        (2023, 2, 2, 1.1, pytest.approx(110)),
        (2024, 1, 0, None, None),
        (2025, 1, 1, 2, None),
    ]


def test_amenity_double_count_is_min_of_city_and_arrondissement_counts_per_type(spark):
    counts = [
        ("75056", "D265", 5),
        ("75101", "D265", 2),
        ("75102", "D265", 1),
        ("75056", "D307", 2),
    ]
    counts += [("69123", "B207", -1), ("69381", "B207", 1), ("01053", "D265", 9)]
    facilities_df = frame(
        spark,
        catalog.FACILITIES.ddl,
        [(code, 2024, type_code[0], type_code, n) for code, type_code, n in counts],
    )
    assert sorted_rows(amenity_double_counts(facilities_df)) == [
        ("69123", 2024, "B", -1, 1, 0, 0, None),
        ("75056", 2024, "D", 7, 3, 10, 3, 30),
    ]
