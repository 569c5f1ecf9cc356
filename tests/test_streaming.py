"""Test that streaming results match batch results regardless of batching, row order and interruptions."""

from random import Random

import pyarrow.parquet as pq
import pytest

from marketlens import catalog
from marketlens.plans.cleaning import clean_facilities, clean_sales
from marketlens.plans.publishing import publish
from marketlens.plans.tables import Tables
from marketlens.streaming.jobs import STREAMS
from tests.support.comparison import assert_matches_sql, sorted_rows
from tests.support.rows import (
    at,
    make_document,
    make_facility_observation,
    get_file_mtimes,
    make_sale,
    write_rows,
)

STATEMENTS = {
    "sales": "stream_sales_silver",
    "price_trend": "stream_price_trend",
    "facilities": "stream_facilities_upsert",
    "deliveries": "stream_quality_monitor",
    "manifest": "stream_landing_manifest",
}


@pytest.mark.parametrize("stream", STREAMS)
def test_out_of_order_micro_batches_with_replay_match_batch_result(
    awkward_folder, lake, tmp_path, stream
):
    table = STREAMS[stream].table
    rows = pq.read_table(awkward_folder / f"{table}.parquet").to_pylist()
    input_dir = tmp_path / "arrivals"
    Random(1).shuffle(rows)

    def ingest_batches(*batch_indices: int):
        for batch_index in batch_indices:
            write_rows(
                input_dir / f"{batch_index}.parquet", table, rows[batch_index::3]
            )
        return STREAMS[stream].catch_up(str(input_dir), lake, files_per_batch=1)

    ingest_batches(0, 1)
    # Simulate a crash after the second micro-batch is merged but before Spark commits it to the checkpoint.
    [commit_file] = tmp_path.glob("lake/**/commits/1")
    commit_file.unlink()
    commit_file.with_name(".1.crc").unlink()
    assert_matches_sql(ingest_batches(2), STATEMENTS[stream], awkward_folder)


def test_retracted_sale_empties_its_month_and_is_not_restored_by_redelivery(
    lake, tmp_path
):
    def ingest_and_get_monthly_counts(batch_index: int, *rows: dict) -> list[tuple]:
        write_rows(tmp_path / "arrivals" / f"{batch_index}.parquet", "mutations", rows)
        trend_df = STREAMS["price_trend"].catch_up(str(tmp_path / "arrivals"), lake)
        return sorted_rows(trend_df.select("month", "nb_transactions"))

    assert ingest_and_get_monthly_counts(
        0, make_sale("a"), make_sale("b", date_mutation="2024-04-01")
    ) == [(3, 1), (4, 1)]
    assert ingest_and_get_monthly_counts(
        1, make_sale("a", surface_reelle_bati="1", date_mutation="2021-01-01")
    ) == [(4, 1)]
    assert ingest_and_get_monthly_counts(2, make_sale("a")) == [(4, 1)]


def test_new_sales_are_appended_without_rewriting_existing_files(lake, tmp_path):
    def ingest_and_get_file_mtimes(id_mutation: str) -> dict:
        write_rows(
            tmp_path / "arrivals" / f"{id_mutation}.parquet",
            "mutations",
            [make_sale(id_mutation)],
        )
        STREAMS["sales"].catch_up(str(tmp_path / "arrivals"), lake)
        return get_file_mtimes(f"{lake.silver.path(catalog.SALES)}/year=2024")

    initial_files = ingest_and_get_file_mtimes("a")
    assert (
        initial_files
        and initial_files.items() < ingest_and_get_file_mtimes("b").items()
    )


def test_streaming_corrections_to_published_batch_output_are_served(
    source, lake, tmp_path
):
    batch_source = source(
        mutations=[make_sale("a"), make_sale("doubled", date_mutation="2024-05-01")]
    )
    clean_sales(batch_source, lake)
    publish(catalog.PRICE_TREND, Tables(batch_source, lake), lake)
    late_sales = make_sale("b", date_mutation="2024-04-01"), make_sale(
        "doubled", ingested_at=at("2025-01-01")
    )
    rows = [
        make_sale("a"),
        *late_sales,
        make_sale("doubled", date_mutation="2024-05-01"),
    ]
    write_rows(tmp_path / "arrivals" / "0.parquet", "mutations", rows)
    for stream in ("price_trend", "sales"):
        STREAMS[stream].catch_up(str(tmp_path / "arrivals"), lake)
    city = Tables(source(), lake).detail("01053").first()
    assert city.nb_transactions == 2 and [point.month for point in city.trend] == [3, 4]


def test_facility_stream_upserts_into_batch_table_and_rewrites_only_affected_departments(
    source, lake, tmp_path
):
    observations = [
        make_facility_observation(code, "D265", 1)
        for code in ("01053", "01054", "02001")
    ]
    clean_facilities(source(facility_docs=[make_document(1, *observations)]), lake)
    unaffected_files = get_file_mtimes(
        f"{lake.silver.path(catalog.FACILITIES)}/year=2022/area=02"
    )
    stale_document = make_document(
        3, make_facility_observation("01054", "D265", 9), ingested_at=at("2024-01-01")
    )
    write_rows(
        tmp_path / "arrivals" / "0.parquet",
        "facility_docs",
        [
            make_document(2, make_facility_observation("01053", "D265", 5)),
            stale_document,
        ],
    )
    STREAMS["facilities"].catch_up(str(tmp_path / "arrivals"), lake)
    assert [row[-1] for row in sorted_rows(lake.read(catalog.FACILITIES))] == [5, 1, 1]
    assert (
        unaffected_files
        and unaffected_files.items() < get_file_mtimes(lake.root).items()
    )
