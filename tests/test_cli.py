"""End-to-end CLI tests, from landing the sample tables to querying the lake."""

import io
import json
from contextlib import redirect_stdout
from pathlib import Path

import pytest

from marketlens import catalog
from marketlens.cli import main
from marketlens.storage.lake import Lake
from tests.support.comparison import assert_matches_sql
from tests.support.rows import get_file_mtimes, make_sale


def run(lake: Path, command: str, *extra_args: str | Path) -> tuple[int, list[dict]]:
    with redirect_stdout(io.StringIO()) as output:
        exit_code = main([*command.split(), *map(str, extra_args), "--lake", str(lake)])
    return exit_code, [json.loads(line) for line in output.getvalue().splitlines()]


@pytest.fixture(scope="module")
def raw(sample_folder) -> Path:
    return sample_folder.with_name("sf0.001")


@pytest.fixture(scope="module")
def built(spark, raw, tmp_path_factory) -> Path:
    """Build a lake's tables from its own landed files and return its root path."""
    lake = tmp_path_factory.mktemp("lake")
    run(lake, "land --raw", raw)
    for job in ("housing", "amenities", "mobility"):
        exit_code, tables = run(lake, "refresh", job)
        assert exit_code == any(table["critical_failures"] for table in tables)
        assert all(table["nb_rows"] > 0 for table in tables)
    return lake


@pytest.mark.parametrize("table", catalog.TABLES_BY_NAME)
def test_table_built_from_landed_files_matches_sql(spark, built, raw, table):
    assert_matches_sql(
        Lake(spark, str(built)).read(catalog.TABLES_BY_NAME[table]), table, raw
    )


def test_rejects_invalid_page_size(tmp_path):
    with pytest.raises(SystemExit):
        run(tmp_path, "cities --size 40001")


def test_landed_files_match_manifests(built):
    assert run(built, "verify") == (0, [])


def test_freshly_built_table_needs_no_compaction(built):
    assert run(built, "compact sales_silver") == (0, [])


@pytest.mark.parametrize("years", [(2023, 2024), (2024, 2023)])
def test_backfill_keeps_late_arriving_sales_in_any_order_and_is_idempotent(
    source, lake, years
):
    rows = [
        make_sale("old", date_mutation="2023-05-01", file_year=2023),
        make_sale("late", date_mutation="2023-12-30"),
    ]
    rows.append(make_sale("a"))
    for year in years:
        assert (
            run(lake.root, "backfill", year, "--raw", source(mutations=rows).folder)[0]
            == 0
        )
    assert sorted(row.id_mutation for row in lake.read(catalog.SALES).collect()) == [
        "a",
        "late",
        "old",
    ]
    updated_folder = source(mutations=[*rows, make_sale("new")]).folder
    run(lake.root, "clean sales_silver --year 2024 --raw", updated_folder)
    mtimes_before = get_file_mtimes(lake.root)
    assert run(lake.root, "backfill --raw", updated_folder) == (
        0,
        [{"done": [], "skipped": [2023, 2024], "failed": []}],
    )
    assert (
        get_file_mtimes(lake.root) == mtimes_before
        and lake.read(catalog.SALES).count() == 4
    )


def test_failed_quality_gate_saves_report_and_exits_with_error(built):
    reports_folder = built / "quality" / "city_metrics_gold"
    nb_reports = len(list(reports_folder.glob("*.json")))
    exit_code, [report] = run(built, "gate market")
    assert (exit_code, report["passed"], len(list(reports_folder.glob("*.json")))) == (
        1,
        False,
        nb_reports + 1,
    )
    assert run(built, "sync-status") == (0, [{"statuses": 34}])


def test_cities_output_is_sorted_and_paginated(built):
    _, page = run(built, "cities --sort population --direction asc --page 2 --size 3")
    assert [city["row_no"] for city in page] == [4, 5, 6]
    assert [city["population"] for city in page] == sorted(
        city["population"] for city in page
    )


@pytest.mark.parametrize(
    ("command", "column", "value"),
    [
        ("districts --city 75056", "nom_commune_parent", "Paris"),
        ("stations --city 75056", "code_commune", "75056"),
        ("prices --type Maison", "type_local", "Maison"),
        ("detail 75056", "code_commune", "75056"),
        ("detail 75115", "code_arrondissement", "75115"),
        ("detail FR", "code_commune", "FR"),
        (
            "rank --budget 250000 --surface 60 --max-station-km 5 --top 3",
            "passes",
            True,
        ),
        ("query national_price_by_type", "code_commune", "FR"),
        ("clean income_silver --year 2026 --departments 75", "table", "income_silver"),
        ("rerun 2024", "year", 2024),
        ("publish price_trend_gold", "table", "price_trend_gold"),
        ("backfill 2021", "done", [2021]),
    ],
)
def test_command_prints_expected_rows(built, command, column, value):
    exit_code, rows = run(built, command)
    assert exit_code == 0 and rows and all(row[column] == value for row in rows)


def test_unknown_location_code_exits_with_error(built):
    assert run(built, "detail 00000") == (1, [])


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("export details", "*/part-*.json"),
        ("export districts", "*/part-*.csv"),
        ("export districts --sort population --direction desc", "*/part-*.csv"),
        ("load age_profile_gold", "demographics.commune_profile/*/part-*.parquet"),
        (
            "load stations_gold --names stations_gold=rail.stops",
            "rail.stops/*/part-*.parquet",
        ),
        ("train segments", "segments.json"),
        ("sweep --keep mutations=current", "mutations.parquet/part-*.parquet"),
    ],
)
def test_command_writes_to_target(built, tmp_path, command, written):
    assert run(built, command, "--target", tmp_path)[0] == 0
    assert list(tmp_path.glob(written))


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("requests", "audit/objects_to_land"),
        ("quarantine", "audit/removed_transaction_rows"),
        ("merge --since 2025-07-01", "gold/city_metrics_gold"),
    ],
)
def test_command_on_raw_tables(spark, raw, tmp_path, command, written):
    exit_code, rows = run(tmp_path, command, "--raw", raw)
    assert (
        exit_code == 0
        and rows
        and spark.read.parquet(f"{tmp_path}/{written}").count() > 0
    )


def test_stream_processes_backlog(spark, raw, tmp_path):
    exit_code, [report] = run(tmp_path, "stream manifest --raw", raw)
    assert (
        exit_code == 0
        and spark.read.parquet(f"{tmp_path}/maintained/landing_manifest").count()
        == report["stored"]
        > 0
    )
