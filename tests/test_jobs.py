"""Test job idempotency and recovery: interrupted, resumed or repeated runs must produce the same tables."""

from dataclasses import replace
from pathlib import Path

import pytest

from marketlens import catalog
from marketlens.gold.market import city_metrics
from marketlens.plans import backfill, market_merge, refresh
from marketlens.plans.cleaning import clean_facilities, clean_sales
from marketlens.plans.scope import Scope
from marketlens.plans.tables import Tables
from marketlens.storage.lake import Lake
from marketlens.storage.scratch import materialize
from tests.support.comparison import assert_same_rows, sorted_rows
from tests.support.rows import (
    at,
    make_document,
    make_facility_observation,
    get_file_mtimes,
    make_raw_df,
    make_sale,
    make_station,
)


def fail(*_):
    raise ConnectionError("the cluster went away")


def test_backfill_continues_after_failed_year_and_retries_it_on_rerun(
    spark, lake, monkeypatch
):
    rows = [
        make_sale("a", file_year=2023),
        make_sale("a", file_year=2024),
        make_sale("b", file_year=2025, date_mutation=""),
    ]
    transactions_df = make_raw_df(spark, "mutations", rows)
    original_finish = type(lake.progress("backfill")).finish
    with monkeypatch.context() as patch:
        patch.setattr(
            "marketlens.storage.progress.Progress.finish",
            lambda progress, year, outcome: (
                fail() if year == "2024" else original_finish(progress, year, outcome)
            ),
        )
        assert backfill.backfill(
            transactions_df, lake, [2023, 2024, 2025]
        ) == backfill.BackfillReport(done=[2023, 2025], skipped=[], failed=[2024])
    assert backfill.backfill(
        transactions_df, lake, [2025, 2024, 2023]
    ) == backfill.BackfillReport(done=[2024], skipped=[2023, 2025], failed=[])
    assert sorted_rows(backfill.stored_totals(lake)) == [
        (None, "01", 1, 1, 200_000),
        (2024, "01", 2, 2, 400_000),
    ]


def test_monthly_run_after_backfill_preserves_earlier_years(source, lake):
    old_sale = make_sale("old", date_mutation="2023-05-01", file_year=2023)
    historical_source = source(
        mutations=[
            old_sale,
            make_sale("filed late", date_mutation="2023-12-30"),
            make_sale("a"),
        ]
    )
    backfill.backfill(historical_source.transactions(), lake, [2023, 2024])
    clean_sales(source(mutations=[make_sale("a"), make_sale("b")]), lake, Scope(2024))
    stored_df = lake.read(catalog.SALES).select("year", "id_mutation")
    assert sorted_rows(stored_df) == [
        (2023, "filed late"),
        (2023, "old"),
        (2024, "a"),
        (2024, "b"),
    ]


def test_backfill_overwrites_only_rows_from_its_source_year(source, lake):
    other_year_sale = make_sale("other", file_year=2025)
    clean_sales(
        source(
            mutations=[
                make_sale("stays"),
                make_sale("goes", date_mutation="2022-01-01"),
                other_year_sale,
            ]
        ),
        lake,
    )
    backfill.backfill(
        source(mutations=[make_sale("stays"), make_sale("comes")]).transactions(),
        lake,
        [2024],
    )
    assert sorted_rows(lake.read(catalog.SALES).select("id_mutation")) == [
        ("comes",),
        ("other",),
        ("stays",),
    ]


def test_refresh_deletes_retracted_sale_when_its_partition_becomes_empty(source, lake):
    retracted_sale = make_sale("lonely", code_commune="02001", code_departement="02")
    old_sale = make_sale("old", date_mutation="2021-01-01")
    clean_sales(source(mutations=[make_sale("a"), retracted_sale, old_sale]), lake)
    raw = source(mutations=[make_sale("a"), retracted_sale, retracted_sale])
    clean_sales(raw, lake)
    assert lake.read(catalog.SALES).count() == 3
    sales_only = replace(
        refresh.HOUSING,
        cleaned=(catalog.SALES,),
        served=(catalog.CITY_METRICS,),
        gates=(),
    )
    refresh.refresh(sales_only, raw, lake, Scope(2024))
    assert sorted_rows(
        lake.read(catalog.CITY_METRICS).select("code_commune", "year")
    ) == [
        ("01053", 2021),
        ("01053", 2024),
    ]


def test_clean_facilities_overwrites_year_across_all_departments(source, lake):
    def make_facility_document(year: int, *codes: str) -> dict:
        return make_document(
            year,
            *(make_facility_observation(code, "D265", 1) for code in codes),
            year=year,
        )

    clean_facilities(
        source(
            facility_docs=[
                make_facility_document(2023, "02001"),
                make_facility_document(2024, "01053", "02001"),
            ]
        ),
        lake,
    )
    clean_facilities(
        source(facility_docs=[make_facility_document(2024, "01053")]), lake
    )
    assert sorted_rows(lake.read(catalog.FACILITIES).select("year", "code_insee")) == [
        (2023, "02001"),
        (2024, "01053"),
    ]


@pytest.mark.parametrize("stage", ["publish", "run_gate"])
def test_interrupted_refresh_resumes_without_rerunning_completed_stages(
    source, lake, monkeypatch, stage
):
    raw = source(
        facility_docs=[
            make_document(
                1,
                make_facility_observation("01053", "D265", 2),
                make_facility_observation("01053", "B207", 1),
            )
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, stage, fail)
        refresh.refresh(refresh.AMENITIES, raw, lake)
    mtimes_before_resume = get_file_mtimes(lake.root)

    assert refresh.refresh(refresh.AMENITIES, raw, lake) == [
        refresh.TableStatus("facilities_silver", 2),
        refresh.TableStatus(
            "commune_services_gold",
            1,
            critical_failures=1,
            warnings=0,
            gate_passed=False,
        ),
    ]
    assert mtimes_before_resume.items() <= get_file_mtimes(lake.root).items()


def test_start_over_discards_progress_of_interrupted_refresh(source, lake, monkeypatch):
    stale_source, fresh_source = (
        source(
            facility_docs=[
                make_document(
                    1, make_facility_observation("01053", "D265", doctor_count)
                )
            ]
        )
        for doctor_count in (1, 5)
    )
    mainland_scope = Scope(departments=tuple(f"{number:02}" for number in range(1, 96)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "publish", fail)
        refresh.refresh(refresh.AMENITIES, stale_source, lake, mainland_scope)
    refresh.refresh(
        refresh.AMENITIES, fresh_source, lake, mainland_scope, start_over=True
    )
    assert lake.read(catalog.SERVICES).first().nb_medecin == 5


def test_next_refresh_ingests_new_data_and_adds_report(source, lake):
    for doctor_count in (1, 5):
        raw = source(
            facility_docs=[
                make_document(
                    1, make_facility_observation("01053", "D265", doctor_count)
                )
            ]
        )
        refresh.refresh(refresh.AMENITIES, raw, lake)
    assert lake.read(catalog.SERVICES).first().nb_medecin == 5
    assert len(list(Path(lake.reports, catalog.SERVICES.name).glob("*.json"))) == 2


def test_mobility_refresh_uses_stored_sales(source, lake):
    clean_sales(
        source(mutations=[make_sale("stored", code_commune="01001", latitude="46.3")]),
        lake,
    )
    refresh.refresh(
        refresh.MOBILITY,
        source(mutations=[make_sale("newer")], stations=[make_station("87")]),
        lake,
    )
    transport_df = lake.read(catalog.TRANSPORT).select(
        "code_commune", "distance_gare_km", "gare_proche_uic"
    )
    assert sorted_rows(transport_df) == [("01001", 11.12, "87"), ("01053", 0.0, None)]


def test_serving_tables_can_be_written_outside_lake_root(spark, source, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), serving=str(tmp_path / "served"))
    refresh.refresh(
        refresh.AMENITIES,
        source(
            facility_docs=[
                make_document(1, make_facility_observation("01053", "D265", 2))
            ]
        ),
        lake,
    )
    assert (
        spark.read.parquet(str(tmp_path / "served" / catalog.SERVICES.name)).count()
        == 1
    )


def test_resumed_market_merge_matches_full_rebuild(source, lake, monkeypatch):
    watermark = at("2025-01-01")
    late_arrival = {"ingested_at": at("2025-02-01")}
    rows = [
        *(
            make_sale("steady", code_commune="01001"),
            make_sale("withdrawn", code_commune="01002"),
            make_sale("joined"),
        ),
        make_sale(
            "withdrawn",
            code_commune="01009",
            date_mutation="2021-01-01",
            **late_arrival,
        ),
        make_sale("newcomer", valeur_fonciere="100000", **late_arrival),
        make_sale("first of its year", date_mutation="2022-01-01", **late_arrival),
    ]
    tables = Tables(source(mutations=rows), lake)
    transactions_df = tables.raw.transactions()
    figures_df = materialize(tables.latest_figures())
    market_merge.start(transactions_df, figures_df, lake, until=watermark)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(market_merge, "merge_served", fail)
        market_merge.merge_deliveries(transactions_df, figures_df, lake, watermark)

    for _ in range(2):
        changes_df = market_merge.merge_deliveries(
            transactions_df, figures_df, lake, watermark
        )
        assert sorted_rows(
            changes_df.select("code_commune", "year", "change", "prix_m2_mean_after")
        ) == [
            ("01002", 2024, "delete", None),
            ("01053", 2022, "insert", 2000),
            ("01053", 2024, "update", 1500),
        ]
    assert_same_rows(
        lake.read(catalog.CITY_METRICS),
        city_metrics(tables.build(catalog.SALES), figures_df),
    )

    updated_tables = Tables(
        source(
            mutations=[
                *rows,
                make_sale("first of its year", ingested_at=at("2025-03-01")),
            ]
        ),
        lake,
    )
    changes_df = market_merge.merge_deliveries(
        updated_tables.raw.transactions(), figures_df, lake, watermark
    )
    assert sorted_rows(changes_df.select("year", "change")) == [(2022, "delete")]
    assert_same_rows(lake.read(catalog.SALES), updated_tables.build(catalog.SALES))
    assert_same_rows(
        lake.read(catalog.CITY_METRICS),
        city_metrics(updated_tables.build(catalog.SALES), figures_df),
    )
    assert updated_tables.detail("01053").first().prix_m2_mean == 1500
