"""Compare every query expressible in SQL with its reference statement on three datasets."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from marketlens import queries
from marketlens.plans.refresh import REFRESH_JOBS, refresh
from marketlens.queries import sql
from marketlens.sources.raw import RawSource
from marketlens.sources.schemas import RAW_TABLES
from marketlens.storage.lake import Lake
from tests.support.comparison import assert_matches_sql
from tests.support.rows import write_tables

QUERIES = queries.get_queries_by_name()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


def _materialise_lake(spark, folder: Path) -> Path:
    """Materialise all tables alongside the raw tables so queries read them instead of recomputing them."""
    for job in REFRESH_JOBS.values():
        refresh(job, RawSource(spark, str(folder)), Lake(spark, str(folder)))
    return folder


@pytest.fixture(scope="module")
def sample_lake(spark, sample_folder, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("sample")
    for name in RAW_TABLES:
        (folder / f"{name}.parquet").symlink_to(sample_folder / f"{name}.parquet")
    return _materialise_lake(spark, folder)


@pytest.fixture(scope="module")
def empty_lake(spark, tmp_path_factory) -> Path:
    return _materialise_lake(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module", params=["awkward_folder", "sample_lake", "empty_lake"])
def folder(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since query planning dominates runtime on small tables."""
    selected_names = {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }

    def run_query(name: str):
        return QUERIES[name](spark, str(folder)).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_query, name) for name in QUERIES if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, folder, results):
    assert_matches_sql(results[name].result(), name, folder)
