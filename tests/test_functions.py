from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from marketlens.functions import aggregates, codes, french, geo, parsing, rounding
from marketlens.functions.ladders import AFFORDABILITY, RAIL, SIZE, band_floor
from marketlens.functions.sql import identifier, literal, lookup, is_in
from tests.support.awkward import INF, NAN, EDGE_CASE_TEXTS
from tests.support.rows import at, evaluate_expression, frame


def assert_expression_results(spark, expression: str, ddl: str, cases: dict) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, ddl, list(cases)),
                strict=True,
            )
        )
        == cases
    )


def test_literal_round_trips(spark):
    values = [
        *filter(None, EDGE_CASE_TEXTS),
        "' OR '1'='1",
        "${spark.app.name}",
        r"\%\_A",
        3,
        -0.25,
        1e-9,
        -INF,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_identifier_escapes_special_characters(spark):
    df = spark.range(1).toDF("a`b. c")
    assert df.selectExpr(identifier("a`b. c")).first()[0] == 0


def test_is_in_returns_false_for_empty_list(spark):
    assert evaluate_expression(spark, is_in("x", []), "x string", ["a", None]) == [
        False,
        False,
    ]


def test_lookup_returns_default_for_null_and_unmapped_labels(spark):
    assert_expression_results(
        spark,
        lookup("x", {"l'a": 1.5}, otherwise="0"),
        "x string",
        {"l'a": 1.5, "b": 0, None: 0},
    )


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid_inputs = [
        None,
        "",
        "120 000",
        "1500,00",
        "NaN",
        "1e5",
        "+5",
        "5.",
        ".5",
        "5\n",
        "\t5",
        "٥",
        "5d",
    ]
    cases = {" 12.50 ": 12.5, "-3": -3.0, "007": 7.0} | dict.fromkeys(invalid_inputs)
    assert_expression_results(spark, parsing.parse_decimal("x"), "x string", cases)


def test_parse_count_accepts_one_to_nine_digits(spark):
    cases = {" 4 ": 4, "999999999": 999_999_999} | dict.fromkeys(
        ["1000000000", "-1", "2.0", ""]
    )
    assert_expression_results(spark, parsing.parse_count("x"), "x string", cases)


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-3-1",
        "2024",
        " 2024-03-01",
        "2024-03-01T00:00",
        "01/03/2024",
        "0000-01-01",
        None,
    ]
    assert_expression_results(
        spark,
        parsing.parse_iso_date("x"),
        "x string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_first_list_item_returns_trimmed_first_entry(spark):
    cases = {"87001479;87271494": "87001479", " A ;A": "A", ";B": "", None: None}
    assert_expression_results(spark, parsing.first_list_item("x"), "x string", cases)


def test_finite_or_null_returns_null_for_infinity_and_nan(spark):
    assert evaluate_expression(
        spark, parsing.finite_or_null("x"), "x double", [1.5, NAN, INF, -INF]
    ) == [1.5, None, None, None]


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert evaluate_expression(
        spark, parsing.utc_date("x"), "x timestamp", [at("2024-01-31T23:59:59")]
    ) == [date(2024, 1, 31)]


def test_try_round_to_integer_rounds_half_away_from_zero(spark):
    cases = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        7.0: 7,
        INF: None,
        1e30: None,
        None: None,
    }
    assert_expression_results(
        spark, rounding.try_round_to_integer("x"), "x double", cases
    )


@pytest.mark.parametrize("digits", [0, 1, 4])
def test_rounded_ratio_matches_decimal_arithmetic(spark, digits):
    rng, step = Random(digits), Decimal(10) ** -digits
    pairs = [
        (rng.randrange(-999, 999), rng.choice([-8, 2, 3, 16, 40, 32_000]))
        for _ in range(300)
    ]
    cases = {
        (a, b): float((Decimal(a) / b).quantize(step, ROUND_HALF_UP)) for a, b in pairs
    }
    assert_expression_results(
        spark,
        rounding.rounded_ratio("a", "b", digits),
        "a bigint, b bigint",
        cases | {(1, 0): None},
    )


def test_gap_pct_rounds_half_toward_positive_infinity(spark):
    cases = {
        (97.5, 100.0): -2,
        (102.5, 100.0): 3,
        (100.0, 0.0): None,
        (100.0, None): None,
    }
    assert_expression_results(
        spark, rounding.gap_pct("a", "b"), "a double, b double", cases
    )


def test_commune_codes_are_padded_or_truncated(spark):
    assert_expression_results(
        spark,
        codes.commune_code("x"),
        "x string",
        {"1053": "01053", "751150": "75115", None: None},
    )


def test_city_code_maps_districts_to_parent_city(spark):
    cases = {
        "75101": "75056",
        "69381": "69123",
        "13216": "13055",
        "69300": "69300",
        "75056": "75056",
        None: None,
    }
    assert_expression_results(spark, codes.city_code("x"), "x string", cases)


def test_extracts_commune_code_and_level_from_geo_id(spark):
    cases = {
        "2025-COM-01053": "01053",
        "2025-ARM-75101": "75101",
        "ARM-1-COM-1053": "01053",
        "COM-ARM-1": "00001",
    }
    assert_expression_results(spark, codes.geo_commune_code("x"), "x string", cases)
    assert_expression_results(
        spark,
        codes.geo_level("x"),
        "x string",
        {"2025-DEP-01": "DEP", "a--": "", "COM-1": None, None: None},
    )


def test_classes_and_bands_include_lower_bound(spark):
    sizes = {
        1_999: "Village",
        2_000: "Bourg",
        99_999: "Ville moyenne",
        100_000: "Grande ville",
        None: None,
    }
    assert_expression_results(spark, SIZE.classify("x"), "x bigint", sizes)
    assert_expression_results(
        spark,
        AFFORDABILITY.classify("x"),
        "x double",
        {6.9: "Très abordable", 12.0: "Tendu", None: None},
    )
    assert_expression_results(
        spark, band_floor("x", [25, 40]), "x int", {24: 0, 25: 25, 99: 40, None: None}
    )


def test_haversine(spark):
    distance = geo.haversine_km("a", "b", "c", "d")
    inputs = [
        (2.3522, 48.8566, 4.8357, 45.764),
        (0.0, 0.0, 180.0, 0.0),
        (179.5, 0.0, -179.5, 0.0),
    ]
    actual = evaluate_expression(
        spark,
        distance,
        "a double, b double, c double, d double",
        [*inputs, (1.0, 1.0, None, 1.0)],
    )
    assert actual == pytest.approx([391.5, 20015.1, 111.2, None], abs=0.05)


def test_french_number_formatting(spark):
    assert_expression_results(
        spark,
        french.price_per_m2("x"),
        "x double",
        {10722.5: "10 723 €/m²", 950.49: "950 €/m²"},
    )
    assert_expression_results(
        spark,
        french.format_count("x", "an", "ans", 1),
        "x double",
        {1.94: "1,9 an", 1.95: "2 ans", None: None},
    )


def test_weighted_mean_variants_differ_in_null_handling(spark):
    df = frame(
        spark, "x double, w bigint", [(10_000.0, 100), (5_000.0, 60), (None, 40)]
    )
    mean_exprs = aggregates.weighted_mean(
        "x", "w", 1
    ), aggregates.weighted_mean_ignore_nulls("x", "w")
    assert tuple(df.selectExpr(*mean_exprs).first()) == (6_500.0, 8_125.0)
    assert tuple(df.filter("x IS NULL").selectExpr(*mean_exprs).first()) == (None, 0.0)


def test_weighted_mode_breaks_ties(spark):
    df = frame(
        spark,
        "x string, w int, p int",
        [("Hub majeur", 5, 1), ("Desservie", 5, 2), (None, 50, 0)],
    )
    mode_exprs = aggregates.weighted_mode("x", RAIL, "w"), aggregates.weighted_mode(
        "x", RAIL, "w", precedence="p"
    )
    assert tuple(df.selectExpr(*mode_exprs).first()) == ("Desservie", "Hub majeur")
    assert tuple(df.filter("x IS NULL").selectExpr(*mode_exprs).first()) == (None, None)
