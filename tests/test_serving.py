import codecs
import csv
import json

from marketlens.analytics import narrative, scoring, trends
from marketlens.gold.market import with_affordability
from marketlens.serving import exports, listings
from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.comparison import sorted_rows
from tests.support.rows import PROFILE_DDL, frame

UNKNOWN_CITY = {
    "code_commune": "02000",
    "nom_commune": "Inconnue",
    "year": 2024,
    "prix_m2_median": 2_000.0,
    "nb_transactions": 1,
}
VILLAGE = {
    **UNKNOWN_CITY,
    "code_commune": "01001",
    "nom_commune": "L'Abergement",
    "population": 1_250,
    "prix_m2_median": 3_000.0,
    "affordability_years": 9.3,
    "affordability_class": "Abordable",
    "nb_gares": 0,
    "distance_gare_km": 3.0,
    "gare_proche_nom": "Vonnas",
    "desserte_class": "Non desservie",
    "niveau_equipement": "Bien équipée",
    "nb_total_equipements": 12,
    "nb_sante": 1,
    "nb_commerces": 3,
    "pct_moins25": 31.0,
    "pct_25_64": 47.0,
}


def test_affordability(spark):
    inputs = [
        (3255.53, 24_500.0),
        (10_722.0, 49_030.0),
        (11_000.0, 0.0),
        (12_000.0, None),
    ]
    result_df = with_affordability(
        frame(spark, "prix_m2_median double, revenu_median double", inputs)
    )
    assert [row[2:] for row in sorted_rows(result_df)] == [
        (9.3, 7.5, "Abordable"),
        (15.3, 4.6, "Tendu"),
        (None, 0.0, None),
        (None, None, None),
    ]


def test_city_ranking_applies_buyer_budget_weights_and_criteria(spark):
    def rank_for_buyer(**buyer_kwargs) -> list[tuple]:
        ranked_df = scoring.rank_cities(
            frame(spark, PROFILE_DDL, [VILLAGE, UNKNOWN_CITY]),
            scoring.Buyer(**buyer_kwargs),
        )
        return sorted_rows(
            ranked_df.select(
                "match_rank", "code_commune", "score", "passes", "surface_atteignable"
            )
        )

    assert rank_for_buyer(desserte_min="any") == [
        (1, "01001", 58, True, None),
        (2, "02000", 0, True, None),
    ]
    assert rank_for_buyer(
        budget_total=210_000,
        surface=70,
        weights=scoring.Weights(1, 0, -5, 0),
        distance_gare_max=3,
    ) == [
        (1, "02000", 100, False, 105),
        (2, "01001", 44, True, 70),
    ]
    assert not any(row[3] for row in rank_for_buyer(equipement_min="Très équipée"))


def test_paragraphs_cover_only_categories_with_data(spark):
    momentum_df = frame(
        spark,
        "code_commune string, change_12_pct int, nb_points int",
        [("01001", -7, 12)],
    )
    paragraphs = narrative.build_paragraphs(
        frame(spark, PROFILE_DDL, [VILLAGE, UNKNOWN_CITY]), momentum_df
    ).collect()
    assert [row.category for row in paragraphs if row.code_commune == "02000"] == [
        "market"
    ]
    assert {
        row.category: (row.tone, row.body)
        for row in paragraphs
        if row.code_commune == "01001"
    } == {
        "affordability": (
            "positive",
            "Le marché est classé « Abordable ». Un logement type y coûte 9,3 ans de revenu médian.",
        ),
        "market": (
            "warning",
            "En 2024, le prix médian est de 3 000 €/m², sur 1 vente. "
            "Il se situe 20 % au-dessus de la moyenne nationale (2 500 €/m²).",
        ),
        "transport": (
            "warning",
            "La commune est classée « Non desservie ». La gare la plus proche, Vonnas, est à 3 km.",
        ),
        "amenities": (
            "positive",
            "Avec 12 équipements, la commune est classée « Bien équipée ». "
            "On y recense 3 commerces, 1 équipement de santé.",
        ),
        "demographics": (
            "positive",
            "La commune compte 1 250 habitants. Les moins de 25 ans y représentent 31 % et les 25-64 ans 47 %. "
            "Ce profil jeune est bien adapté aux jeunes actifs.",
        ),
        "trend": (
            "positive",
            "Sur les 12 derniers mois avec des ventes, le prix médian a baissé de 7 %.",
        ),
    }


def test_forecast_requires_three_years_and_is_clamped_at_zero(spark):
    history = [
        ("a", 2020, 3000.0),
        ("a", 2021, 2499.5),
        ("a", 2024, 998.0),
        ("b", 2023, 900.0),
        ("b", 2024, 950.0),
    ]
    metrics_df = frame(
        spark, "code_commune string, year int, prix_m2_median double", history
    )
    forecast_df = trends.forecast(
        metrics_df.selectExpr("*", "1L AS nb_transactions")
    ).dropna(subset="forecast")
    assert sorted_rows(forecast_df.select("year", "forecast")) == [
        (2024, 998),
        (2025, 498),
        (2026, 0),
        (2027, 0),
    ]


def test_name_filter_treats_wildcards_as_literals(spark):
    cities_df = frame(spark, PROFILE_DDL, [VILLAGE, UNKNOWN_CITY])
    assert [
        row.code_commune
        for row in listings.list_cities(cities_df, name="l'AB").collect()
    ] == ["01001"]
    assert listings.list_cities(cities_df, name="%").count() == 0


def test_json_feed_includes_null_fields(spark, tmp_path):
    exports.write_json_feed(
        frame(spark, "code string, price double", [("01", None)]), str(tmp_path)
    )
    lines = [
        line
        for path in tmp_path.rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [{"code": "01", "price": None}]


def test_spreadsheet_round_trips_as_single_sorted_csv(spark, tmp_path, as_on_a_cluster):
    rows = [
        (text, position, 12_345_678.9 if text else None)
        for position, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    unsorted_df = frame(spark, "name string, n int, x double", rows[::-1])
    stored_df = exports.read_spreadsheet(
        spark,
        exports.write_spreadsheet(unsorted_df, "n", str(tmp_path)),
        unsorted_df.schema,
    )
    assert [tuple(row) for row in stored_df.collect()] == [
        (text or None, n, x) for text, n, x in rows
    ]

    [path] = tmp_path.rglob("part-*.csv")
    assert path.read_bytes().startswith(codecs.BOM_UTF8 + b"name;n;x\n;1;\n")
    with path.open(encoding="utf-8-sig", newline="") as csv_file:
        records = list(csv.reader(csv_file, delimiter=";"))
    assert records[1:] == [
        [text or "", str(n), "12345678.9" if x else ""] for text, n, x in rows
    ]
