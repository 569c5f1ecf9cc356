import os
from pathlib import Path

import pytest

from marketlens.session import build_session, local_settings
from marketlens.sources.raw import RawSource
from marketlens.storage.lake import Lake
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **local_settings(8),
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "OFF",
    }
    session = build_session("tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def source(spark, tmp_path_factory):
    """Return a factory that builds a raw source from the given rows per table; other tables are empty."""
    return lambda **tables: RawSource(
        spark, str(write_tables(tmp_path_factory.mktemp("raw"), **tables))
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so that small data is planned like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
