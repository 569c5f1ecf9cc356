from datetime import date
from pathlib import Path

import pytest

from marketlens import catalog
from marketlens.plans import cleaning
from marketlens.plans.scope import Scope
from marketlens.silver import cubes, sales, stations
from tests.support.comparison import sorted_rows
from tests.support.rows import (
    at,
    make_commune,
    make_document,
    make_facility_observation,
    get_file_mtimes,
    make_population_observation,
    make_raw_df,
    make_sale,
    make_station,
)


def get_clean_prices(spark, *rows: dict) -> dict[str, float]:
    return dict(
        sorted_rows(
            sales.clean_sales(
                make_raw_df(spark, "mutations", rows), ["id_mutation", "prix_m2"]
            )
        )
    )


def test_keeps_only_single_dwelling_sales(spark):
    prices = get_clean_prices(
        spark,
        *(make_sale("with garage"), make_sale("with garage", type_local="Dépendance")),
        *(make_sale("repeated"), make_sale("repeated")),
        *(
            make_sale("with tiny flat"),
            make_sale(
                "with tiny flat", type_local="Appartement", surface_reelle_bati="5"
            ),
        ),
        make_sale("exchange", nature_mutation="Echange"),
    )
    assert prices == {"with garage": 2000.0}


def test_price_bounds_apply_after_exact_rounding(spark):
    values = ["49999", "49999.5", "2000000.49", "2000000.5", "100100.5", "0"]
    small_dwellings = [
        make_sale(surface, surface_reelle_bati=surface, valeur_fonciere="9010")
        for surface in ("9", "9.01")
    ]
    prices = get_clean_prices(
        spark,
        *(make_sale(value, valeur_fonciere=value) for value in values),
        *small_dwellings,
    )
    assert prices == {
        "49999.5": 500.0,
        "2000000.49": 20000.0,
        "100100.5": 1001.01,
        "9.01": 1000.0,
    }


def test_keeps_sales_with_invalid_date_or_location(spark):
    rows = [
        make_sale("a", code_commune="1053"),
        make_sale("b", date_mutation="2023-02-30", code_commune="", longitude="5,2"),
    ]
    cleaned_df = sales.clean_sales(make_raw_df(spark, "mutations", rows))
    assert sorted_rows(
        cleaned_df.select(
            "id_mutation", "date_mutation", "month", "code_commune", "longitude"
        )
    ) == [
        ("a", date(2024, 3, 15), 3, "01053", 5.2),
        ("b", None, None, None, None),
    ]


def test_multi_unit_prices_require_distinct_dwellings_with_valid_surfaces(spark):
    surfaces_by_sale = {
        "pair": ["60", "40", "40.0"],
        "repeat": ["50", "50"],
        "tiny": ["60", "9"],
        "absurd": ["60", "40", "9" * 30],
    }
    rows = [
        make_sale(sale_id, surface_reelle_bati=surface)
        for sale_id, surfaces in surfaces_by_sale.items()
        for surface in surfaces
    ]
    prices_df = sales.compute_multi_unit_prices(make_raw_df(spark, "mutations", rows))
    assert sorted_rows(prices_df) == [("pair", "01053", 2, 100, 200_000, 2_000)]


def test_removed_rows_are_quarantined_unchanged(source, lake):
    rows = [
        make_sale("kept"),
        make_sale("cheap", valeur_fonciere=" 10 "),
        make_sale("land", type_local=None),
        *[make_sale("twice")] * 2,
    ]
    funnel_df = cleaning.quarantine_removed_rows(source(mutations=rows), lake)
    assert sum(row.nb_rows for row in funnel_df.collect()) == len(rows)
    assert sorted_rows(
        lake.audit.read(cleaning.REMOVED_ROWS).select(
            "id_mutation", "valeur_fonciere", "outcome"
        )
    ) == [
        ("cheap", " 10 ", "price_too_low"),
        ("land", "200000", "not_a_dwelling"),
        *[("twice", "200000", "several_dwellings")] * 2,
    ]


def test_deduplication_keeps_latest_observation_even_if_null(spark):
    documents = [
        make_document(
            9,
            make_population_observation("01001", 1),
            make_population_observation("01002", 1),
            ingested_at=at("2024-01-01"),
        ),
        make_document(
            1,
            make_population_observation("01001", None),
            make_population_observation("01002", 2),
            make_population_observation("01003", 1),
        ),
        make_document(
            2,
            make_population_observation("01003", 2),
            make_population_observation("1003", 2.5),
            make_population_observation("09999", 7),
        ),
    ]
    communes_df = make_raw_df(
        spark, "communes", [make_commune(f"100{i}") for i in (1, 2, 3)]
    )
    population_df = cubes.population(
        make_raw_df(spark, "population_docs", documents), communes_df
    )
    assert dict(sorted_rows(population_df.select("code_insee", "population"))) == {
        "01001": None,
        "01002": 2,
        "01003": 3,
    }


def test_falls_back_to_embedded_communes_when_official_list_is_empty(source, lake):
    document = make_document(
        1,
        make_population_observation("01053", 40_000),
        communes=[make_commune("1053", "Bourg-en-Bresse")],
    )
    cleaning.clean_population(
        source(
            population_docs=[
                document,
                make_document(2, make_population_observation("01054", 5)),
            ]
        ),
        lake,
    )
    assert sorted_rows(lake.read(catalog.POPULATION)) == [
        ("01053", 2022, "Bourg-en-Bresse", "01", "84", 40_000)
    ]


def test_station_uses_latest_non_null_traffic(spark):
    stations_df = make_raw_df(
        spark,
        "stations",
        [
            make_station("1;2"),
            make_station("1", nom=None),
            make_station("3"),
            make_station(" ;4"),
        ],
    )
    traffic_rows = [
        ("1", None, None, 70, 900),
        ("1", None, None, 80, None),
        ("2", None, 5, 5, 5),
    ]
    cleaned_df = stations.clean_stations(
        stations_df, make_raw_df(spark, "station_traffic", traffic_rows)
    )
    assert sorted_rows(
        cleaned_df.select("code_uic", "nom_gare", "frequentation", "frequentation_year")
    ) == [
        ("1", "Gare 1;2", 80, 2023),
        ("3", "Gare 3", None, None),
    ]


def test_scoped_run_overwrites_only_its_partitions(source, lake):
    out_of_scope_rows = [
        make_sale("paris", code_departement="75"),
        make_sale("old", date_mutation="2023-01-01"),
    ]
    counts = cleaning.clean_sales(
        source(
            mutations=[
                make_sale("first"),
                make_sale("land", type_local=None),
                *out_of_scope_rows,
            ]
        ),
        lake,
    )
    assert (counts.read, counts.written) == (4, 3)
    mtimes_before = get_file_mtimes(lake.root)

    updated_source = source(
        mutations=[
            make_sale("second"),
            make_sale("out of scope", code_departement="75"),
        ]
    )
    cleaning.clean_sales(updated_source, lake, Scope(2024, ("01",)))
    stored_df = lake.read(catalog.SALES).select("id_mutation", "code_departement")
    assert sorted_rows(stored_df) == [("old", "01"), ("paris", "75"), ("second", "01")]
    overwritten_partitions = {
        path.parent
        for path, _ in mtimes_before.items() - get_file_mtimes(lake.root).items()
        if path.suffix == ".parquet"
    }
    assert overwritten_partitions == {
        Path(lake.silver.path(catalog.SALES), "year=2024", "code_departement=01")
    }


def test_scoped_run_caps_year_at_latest_vintage_and_preserves_other_departments(
    source, lake
):
    def make_source(count: int):
        observations = make_facility_observation(
            "01053", "D265", count
        ), make_facility_observation("97101", "D265", count)
        return source(
            facility_docs=[
                make_document(1, *observations, year=2023),
                make_document(2, *observations, year=2024),
            ]
        )

    cleaning.clean_facilities(make_source(1), lake)
    cleaning.clean_facilities(make_source(2), lake, Scope(2026, ("971",)))
    assert sorted_rows(
        lake.read(catalog.FACILITIES).select("code_insee", "year", "nb")
    ) == [
        ("01053", 2023, 1),
        ("01053", 2024, 1),
        ("97101", 2023, 1),
        ("97101", 2024, 2),
    ]


@pytest.mark.parametrize("rows", [[], [make_sale("land", type_local=None)]])
def test_reports_counts_when_output_is_empty(source, lake, rows):
    counts = cleaning.clean_sales(source(mutations=rows), lake)
    assert (counts.read, counts.written) == (len(rows), 0)


def test_rerun_is_idempotent(source, lake):
    cleaning.clean_sales(
        source(
            mutations=[make_sale("a"), make_sale("old", date_mutation="2023-05-01")]
        ),
        lake,
    )
    updated_source = source(
        mutations=[
            make_sale("a"),
            make_sale("b"),
            make_sale("misfiled", date_mutation="2023-06-01"),
        ]
    )
    for _ in range(2):
        report_df = cleaning.rerun_sales_year(updated_source, lake, 2024)
        assert sorted_rows(report_df.select("year", "nb_sales", "replaced")) == [
            (2023, 1, False),
            (2024, 2, True),
        ]


def test_department_rerun_excludes_rows_for_other_departments(source, lake):
    paris = {"code_departement": "75", "file_departement": "75"}
    cleaning.clean_sales(
        source(mutations=[make_sale("a"), make_sale("b", **paris)]), lake
    )
    updated_source = source(
        mutations=[
            make_sale("c"),
            make_sale("stray", code_departement="75"),
            make_sale("d", **paris),
        ]
    )
    cleaning.rerun_sales_year(updated_source, lake, 2024, ["01"])
    assert sorted_rows(lake.read(catalog.SALES).select("id_mutation")) == [
        ("b",),
        ("c",),
    ]
