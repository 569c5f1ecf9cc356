"""Check the physical plan properties that determine scalability on large datasets."""

import re

import pytest

from marketlens import catalog
from marketlens.analytics import trends
from marketlens.plans.cleaning import clean_sales
from marketlens.plans.sales_updates import filter_by_transaction_ids
from marketlens.plans.scope import Scope
from marketlens.plans.tables import Tables
from marketlens.queries import analysis, quality
from marketlens.storage.stores import FolderStore
from tests.support.rows import frame, make_sale


@pytest.fixture
def tables(spark, sample_folder, as_on_a_cluster) -> Tables:
    return Tables.at(spark, str(sample_folder))


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_profiles_avoid_broadcast_cartesian_python_and_single_partition_operators(
    tables, plan
):
    assert not re.search(
        "Broadcast|Cartesian|Python|SinglePartition", plan(tables.city_profiles())
    )


def test_nearest_station_uses_equi_join(spark, tables, plan):
    assert not re.search(
        "NestedLoop|Cartesian",
        plan(analysis.sale_nearest_station(spark, tables.raw.folder)),
    )


def test_cleaning_prunes_scan_and_aggregates_before_single_shuffle(tables, plan):
    physical_plan = plan(tables.sales(["year", "prix_m2"]))
    assert re.search(
        r"PushedFilters: .*EqualTo\(nature_mutation,Vente\)", physical_plan
    )
    assert not re.search("ReadSchema: .*(adresse|longitude)", physical_plan)
    assert (
        "partial_count" in physical_plan
        and len(re.findall(r"\(\d+\) Exchange", physical_plan)) == 1
    )


def test_cleaning_job_counts_all_rows_without_blocking_predicate_pushdown(
    source, lake, plan, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        FolderStore,
        "write",
        lambda store, table, rows, replacing: written_dfs.append(rows) or 0,
    )
    assert (
        clean_sales(
            source(mutations=[make_sale("a"), make_sale("b", type_local=None)]),
            lake,
            Scope(2024),
        ).read
        == 2
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(nature_mutation,Vente\)", plan(*written_dfs)
    )


def test_transaction_id_lookup_pushes_down_ranges_without_shuffling_history(
    spark, tables, plan
):
    ids_df = frame(spark, "id_mutation string", [("2021-7",), ("2025-1",), ("2025-3",)])
    physical_plan = plan(filter_by_transaction_ids(tables.raw.transactions(), ids_df))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id_mutation,202", physical_plan
    )
    assert "hashpartitioning" not in physical_plan


def test_document_scan_prunes_nested_fields_and_deduplicates_before_shuffle(
    tables, plan
):
    physical_plan = plan(tables[catalog.AGE_SEX])
    assert not re.search(
        "ReadSchema: .*(time_period|rp_measure|communes)", physical_plan
    )
    assert "row_number(), 1, Partial" in physical_plan


def test_unused_inputs_are_not_scanned(tables, plan):
    assert "_docs" not in plan(trends.forecast(tables[catalog.CITY_METRICS]))
    assert not re.search(
        "stations|facility_docs",
        plan(tables.city_profiles().select("prix_m2_median", "pct_65plus")),
    )


def test_profiles_scan_sales_once(tables, plan):
    profiles_df = tables.city_profiles()
    profiles_df.collect()
    final_plan, _, details = plan(profiles_df).partition("== Initial Plan ==")
    scan_ids = re.findall(r"\((\d+)\) Scan parquet \n[^\n]*id_mutation", details)
    assert sum(f"({scan_id})" in final_plan for scan_id in scan_ids) == 1


def test_all_rules_share_one_scan(spark, tables, plan):
    assert (
        len(
            re.findall(
                r"\(\d+\) Scan",
                plan(quality.quality_rules_check(spark, tables.raw.folder)),
            )
        )
        == 1
    )


def test_filter_on_stored_table_prunes_partitions(source, lake, plan):
    clean_sales(source(mutations=[make_sale("a")]), lake)
    physical_plan = plan(
        lake.read(catalog.SALES).filter("year = 2024 AND code_departement = '01'")
    )
    assert re.search("PartitionFilters: .*year.*code_departement", physical_plan)
