"""Test serving metrics against hand-computed values for a few cities, covering ties, nulls and boundaries."""

import math

import pytest

from marketlens import catalog
from marketlens.analytics import buyers, comparisons, narrative, scoring, trends
from marketlens.bronze import requests
from marketlens.quality.coverage import source_coverage
from marketlens.serving import maps, national, profiles
from tests.support.comparison import sorted_rows
from tests.support.rows import PROFILE_DDL, at, frame, make_raw_df


def city(code: str, price: float = 2000.0, sales: int = 1, **overrides) -> dict:
    defaults = {
        "code_departement": code[:2],
        "year": 2024,
        "prix_m2_median": price,
        "nb_transactions": sales,
    }
    return {"code_commune": code, **defaults, **overrides}


@pytest.fixture
def cities(spark):
    return lambda *rows: frame(spark, PROFILE_DDL, rows)


@pytest.fixture
def trend(spark):
    return lambda *points: frame(
        spark, catalog.PRICE_TREND.ddl, [(*point, 1) for point in points]
    )


def test_national_price_is_weighted_by_transaction_count(cities):
    summary = national.build_national_summary(
        cities(city("75056", 10_000, 100), city("69123", 5_000, 60))
    ).first()
    assert (summary.code_commune, summary.prix_m2_median, summary.nb_transactions) == (
        "FR",
        8125.0,
        160,
    )
    assert summary.population is None and summary.affordability_class is None


def test_nulls_are_weighted_in_national_summary_but_ignored_in_regional_means(cities):
    cities_df = cities(
        city(
            "01001",
            1000.04,
            population=100,
            revenu_median=30_002,
            region="Est",
            desserte_class="Hub majeur",
        ),
        city("01002", 1000.06, population=300, desserte_class="Desservie"),
    )
    summary = national.build_national_summary(cities_df).first()
    assert (summary.prix_m2_median, summary.revenu_median, summary.desserte_class) == (
        1000.1,
        7501,
        "Desservie",
    )
    assert sorted_rows(
        national.compute_regional_means(cities_df).select(
            "scope", "region", "nb_cities", "revenu_median"
        )
    ) == [
        ("country", None, 2, 30_002),
        ("region", None, 1, 0),
        ("region", "Est", 1, 30_002),
    ]


def test_details_use_latest_year_and_sort_time_series(spark, cities, trend):
    metrics_df = cities(
        city("01001", 3000, 1),
        city("01001", 1000, 2, year=2021),
        city("01002", 2000, 3),
    )
    metrics_df = catalog.CITY_METRICS.conform(metrics_df)
    trend_df = trend(("01001", 2024, 2, 3000), ("01001", 2021, 11, 1000))
    age_rows = [
        {"code_commune": "01001", "year": year, "pct_moins25": share}
        for year, share in ((2022, 30), (2016, 40))
    ]
    empty_dfs = (
        frame(spark, table.ddl, []) for table in (catalog.TRANSPORT, catalog.SERVICES)
    )
    enrichment_dfs = *empty_dfs, frame(spark, catalog.AGE_PROFILE.ddl, age_rows)
    first, second = (
        profiles.city_details(metrics_df, trend_df, *enrichment_dfs)
        .sort("code_commune")
        .collect()
    )
    assert (first.year, first.pct_moins25, first.nb_gares, second.pct_moins25) == (
        2024,
        30,
        None,
        None,
    )
    assert [point.year for point in first.metrics_by_year] == [2021, 2024]
    assert [point.month for point in first.trend] == [11, 2]
    national_detail = national.detail(
        profiles.city_profiles(metrics_df, *enrichment_dfs), metrics_df, trend_df
    ).first()
    assert (national_detail.nom_commune, national_detail.nb_transactions) == (
        "France entière",
        4,
    )
    assert [point.prix_m2_median for point in national_detail.metrics_by_year] == [
        1000,
        2250,
    ]


def test_grid_cells_include_lower_bound_and_selected_city_is_not_clustered(cities):
    coordinates = {
        "a": (0, 1),
        "b": (2, 2),
        "c": (2.8125, 1),
        "selected": (1, 1),
        "nowhere": (1, None),
    }
    cities_df = cities(
        *(
            city(code, longitude=lon, latitude=lat)
            for code, (lon, lat) in coordinates.items()
        )
    )
    assert sorted_rows(maps.cluster_cities_by_grid(cities_df, [5], "selected")) == [
        (5, 64, 63, False, 2, 1, 1.5, None, 17),
        (5, 64, 63, True, 1, 1, 1, "selected", None),
        (5, 65, 63, False, 1, 2.8125, 1, "c", None),
    ]


def test_bounding_boxes_use_only_mainland_cities_when_available(cities):
    coordinates = {
        "01001": (9.8, 41),
        "01002": (5, 46),
        "01003": (46, 5),
        "97411": (55, -21),
        "02001": (None, None),
    }
    cities_df = cities(
        *(
            city(code, longitude=lon, latitude=lat)
            for code, (lon, lat) in coordinates.items()
        )
    )
    assert sorted_rows(maps.compute_bounding_boxes(cities_df)) == [
        ("country", None, True, 2, 41, 46, 5, 9.8),
        ("department", "01", True, 2, 41, 46, 5, 9.8),
        ("department", "02", False, 0, None, None, None, None),
        ("department", "97", False, 1, -21, -21, 55, 55),
    ]


def test_legend_bands_include_lower_bound_and_charts_fill_nulls_with_zero(cities):
    scored_df = scoring.with_scores(
        cities(city("a", 4500, pct_moins25=30.07, pct_25_64=49.93), city("b", 2999.99))
    )
    assert sorted_rows(maps.assign_legend_bands(scored_df)) == [
        ("a", 75, 4500, 4000, 80),
        ("b", 0, 0, 0, None),
    ]
    charts_df = (
        maps.build_chart_indicators(scored_df)
        .groupBy("code_commune", "chart")
        .agg({"indicator_value": "max"})
    )
    assert [row[2] for row in sorted_rows(charts_df)] == [49.93, 0, 86, 0, 0]


def test_shares_are_rounded_independently_and_tied_districts_have_same_rank(
    spark, cities
):
    price_by_type_df = frame(
        spark,
        catalog.PRICE_BY_TYPE.ddl,
        [("a", "Appartement", 4000, 50, 1), ("a", "Maison", 3000, 90, 7)],
    )
    assert sorted_rows(
        comparisons.dwelling_type_shares(price_by_type_df).select(
            "share_pct", "price_pct_of_max"
        )
    ) == [
        (13, 100),
        (88, 75),
    ]
    prices = {"75101": 1025, "75102": 1025, "75103": 975}
    rows = [
        city(code, price, code_arrondissement=code, code_commune_parent="75056")
        for code, price in prices.items()
    ]
    gaps_df = comparisons.district_gaps(
        frame(spark, catalog.DISTRICT_METRICS.ddl, rows), cities(city("75056", 1000, 4))
    )
    assert [row[-3:] for row in sorted_rows(gaps_df)] == [
        (3, 25, 1),
        (3, 25, 1),
        (-2, 25, 3),
    ]


def test_coverage_distinguishes_null_zero_and_stale_values(cities):
    populated_fields = {
        "revenu_median": 0,
        "pct_moins25": 0,
        "niveau_equipement": "Équipée",
        "desserte_class": "Desservie",
    }
    cities_df = cities(
        city(
            "01001",
            population=0,
            insee_ref_year=2016,
            revenu_ref_year=2023,
            **populated_fields,
        ),
        city("01002", sales=7),
        city(
            "02001", sales=2, code_departement=None, population=9, insee_ref_year=2022
        ),
    )
    assert sorted_rows(source_coverage(cities_df)) == [
        (None, 1, 0, 1, 1, 1, 1, 0, 0, 1, 2),
        ("01", 2, 1, 1, 1, 1, 1, 1, 0, 1, 7),
    ]


MARKET = (
    city("01001", 2000, desserte_class="Desservie", distance_gare_km=2),
    city("01002", 3000, niveau_equipement="Équipée", affordability_class="Abordable"),
    city("01003", 2000, desserte_class="Non desservie", distance_gare_km=2.01),
    city("02001", 5000),
)


def test_criteria_budget_and_weights_apply_per_buyer(spark, cities):
    price_only = {
        "weight_transport": 0,
        "weight_services": -5,
        "budget_total": 210_000,
        "surface": 70,
    }
    buyer_rows = [
        {"buyer_id": 1, **price_only},
        {"buyer_id": 2, "distance_gare_max": 2},
    ]
    buyer_rows += [
        {"buyer_id": 3, "desserte_min": "Non desservie"},
        {"buyer_id": 4, "equipement_min": "Bien équipée"},
    ]
    buyers_df = make_raw_df(spark, "buyer_profiles", buyer_rows)
    market_df = cities(*MARKET)
    assert sorted_rows(buyers.count_matching_cities(buyers_df, market_df)) == [
        (1, 4, 2000),
        (2, 1, 2000),
        (3, 2, 2000),
        (4, 0, None),
    ]
    assert sorted_rows(buyers.recommendations(buyers_df, market_df, size=3)) == [
        (1, 1, "01001", 100, 105),
        (1, 2, "01003", 100, 105),
        (1, 3, "01002", 44, 70),
        (2, 1, "01001", 55, None),
        (3, 1, "01001", 55, None),
        (3, 2, "01003", 10, None),
    ]
    assert sorted_rows(
        buyers.department_scores(buyers_df.filter("buyer_id < 3"), market_df)
    ) == [
        (1, "01", 81, 3),
        (1, "02", 0, 1),
        (2, "01", 44, 1),
        (2, "02", 0, 0),
    ]


def test_batch_scoring_matches_single_buyer_scoring_including_non_finite_settings(
    spark, cities
):
    settings = [
        (210_000, 70, None),
        (math.nan, 70, math.nan),
        (210_000, math.inf, -math.inf),
        (math.inf, 70, 2),
    ]
    fields = ("budget_total", "surface", "distance_gare_max")
    market_df = cities(*MARKET)
    buyer_criteria = [dict(zip(fields, values)) for values in settings]
    buyers_df = make_raw_df(
        spark,
        "buyer_profiles",
        [
            {"buyer_id": buyer_id, **values}
            for buyer_id, values in enumerate(buyer_criteria)
        ],
    )
    batch_rows = sorted_rows(
        buyers.recommendations(buyers_df, market_df).drop("match_rank")
    )
    for buyer_id, criteria in enumerate(buyer_criteria):
        single_buyer_df = scoring.rank_cities(
            market_df, scoring.Buyer(**criteria)
        ).filter("passes")
        expected = sorted_rows(
            single_buyer_df.select("code_commune", "score", "surface_atteignable")
        )
        assert [row[1:] for row in batch_rows if row[0] == buyer_id] == expected


def test_budget_and_surface_limits_are_inclusive(spark):
    ddl = "year int, type_local string, valeur_fonciere double, surface_reelle_bati double"
    sales = [
        (2025, "Maison", 200, 70),
        (2025, "Appartement", 201, 90),
        (2024, "Maison", 1, 99),
        (None, None, 1, 99),
    ]
    limits = [(1, 200, 70), (2, None, 70.5), (3, 0, math.nan)]
    buyers_df = frame(
        spark, "buyer_id bigint, budget_total double, surface double", limits
    )
    result_df = buyers.affordable_sales(buyers_df, frame(spark, ddl, sales))
    assert sorted_rows(result_df) == [(1, 1, 1, 70), (2, 1, 0, 90), (3, 0, 0, None)]


def test_department_rollup_breaks_label_ties_by_top_scoring_city(cities):
    rows = city("01001", 1000, affordability_class="Tendu"), city(
        "01002", 2001, affordability_class="Très abordable"
    )
    result_df = scoring.department_rollup(
        scoring.with_scores(cities(*rows, city("x", code_departement=None)))
    )
    assert sorted_rows(result_df) == [
        ("01", 2, 1500.5, None, None, "Très abordable", None, None, 73, "01002")
    ]


def test_momentum_uses_twelve_point_window_and_rounds_half_up(trend):
    monthly_prices = [
        ("a", 2024, month, {1: 2000, 12: 1950}.get(month, 1500))
        for month in range(1, 13)
    ]
    result_df = trends.momentum(
        trend(("a", 2021, 6, 9000), *monthly_prices, ("b", 2023, 5, 1000))
    )
    assert sorted_rows(result_df) == [
        ("a", 2024, 12, 1950, pytest.approx(30), 12, -2),
        ("b", 2023, 5, 1000, None, 1, None),
    ]


def test_monthly_bars_compare_against_previous_year_with_sales(trend):
    bars_df = trends.monthly_bars(
        trend(
            ("a", 2024, 1, 3), ("a", 2022, 12, 2), ("a", 2021, 6, 1), ("b", 2023, 5, 4)
        )
    )
    assert bars_df.count() == 24
    assert sorted_rows(
        bars_df.dropna(how="all", subset=["current_price", "previous_price"])
    ) == [
        ("a", 1, 2024, 2022, 3, None),
        ("a", 12, 2024, 2022, None, 2),
        ("b", 5, 2023, None, 4, None),
    ]


def test_backtest_requires_four_years_and_strictly_lower_error_to_beat_baseline(cities):
    prices = {
        "tie": (1000, 1100, 1200, 1250),
        "win": (1000, 1100, 1200, 1250.01),
        "short": (1000, 1100, 1200),
    }
    rows = [
        city(code, price, year=2021 + offset)
        for code, series in prices.items()
        for offset, price in enumerate(series)
    ]
    assert sorted_rows(trends.backtest(cities(*rows))) == [
        ("tie", 2024, 3, 1250, 1300, 1200, False),
        ("win", 2024, 3, 1250.01, 1300, 1200, True),
    ]


def test_transitions_pair_only_consecutive_years_with_non_null_class(cities):
    def make_year_pair(
        code: str,
        start_year: int,
        start_class: str | None,
        price: float,
        population: int | None,
    ) -> tuple:
        end_row = city(code, price, affordability_class="Tendu", population=population)
        return (
            city(code, 1000, year=start_year, affordability_class=start_class),
            end_row,
        )

    valid_pairs = make_year_pair("a", 2023, "Abordable", 1500, 10), make_year_pair(
        "b", 2023, "Abordable", 2500, None
    )
    excluded_pairs = make_year_pair("gap", 2022, "Abordable", 1, 1), make_year_pair(
        "unclassed", 2023, None, 1, 1
    )
    result_df = trends.affordability_transitions(
        cities(*sum(valid_pairs + excluded_pairs, ()))
    )
    assert sorted_rows(result_df) == [(2024, "Abordable", "Tendu", 2, 10, 2)]


def test_summary_mentions_price_gap_of_at_least_five_percent(cities):
    expensive_city = city(
        "a",
        1050,
        nom_commune="Haut",
        affordability_class="Très tendu",
        desserte_class="Hub majeur",
    )
    result_df = narrative.build_summaries(
        cities(expensive_city, city("b", 960, nom_commune="Bas"), city("c", 990))
    )
    assert [summary for _, summary in sorted_rows(result_df)] == [
        "Haut présente un marché très tendu, avec un prix médian 5 % au-dessus de la moyenne nationale "
        "(1\u202f050 €/m²). Côté cadre de vie : desserte « hub majeur ».",
        "Bas en un coup d'œil, à 960 €/m².",
        None,
    ]


def test_requests_are_applied_in_order_of_timestamp_then_id(spark):
    attempts = [
        (5, 1, None, False),
        (1, 2, 200, None),
        (2, 2, 200, False),
        (3, 3, 500, True),
        (4, 4, 200, True),
    ]
    defaults = {"dataset": "/insee/", "year": 2025, "departement": "01"}
    rows = [
        {
            **defaults,
            "request_id": request_id,
            "requested_at": at(f"2025-01-0{day}"),
            "http_status": status,
            "force_reload": forced,
        }
        for request_id, day, status, forced in attempts
    ]
    rows.append({**rows[0], "request_id": 6, "departement": ""})
    rows = [{**row, "size_bytes": 10 * row["request_id"]} for row in rows]
    outcomes_df = requests.classify_requests(
        make_raw_df(spark, "landing_requests", rows)
    )
    assert sorted_rows(
        outcomes_df.select("request_id", "outcome", "stored_request_id")
    ) == [
        (1, "landed", 1),
        (2, "skipped", 1),
        (3, "failed", 1),
        (4, "landed", 4),
        (5, "failed", None),
        (6, "failed", None),
    ]
    assert sorted_rows(requests.summary(requests.object_totals(outcomes_df))) == [
        ("insee", 2022, 6, 2, 1, 3, 2, 1, 40)
    ]
