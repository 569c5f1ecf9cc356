"""Database load tests against a fake server that records each operation. The host and user are placeholders."""

import re
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from marketlens import catalog
from marketlens.gold.constraints import DuplicateKeyError
from marketlens.plans.publishing import overwrite_serving_table
from marketlens.storage.database import DatabaseStore
from marketlens.storage.lake import Lake
from marketlens.storage.stores import RowCountError
from tests.support.comparison import sorted_rows
from tests.support.rows import frame

TREND = [("01053", 2024, 3, 2000.5, 4), ("01053", 2024, 13, 1000.0, 1)]
TARGET = "market.city_price_trend"
COLUMNS = "code_commune, year, month, prix_m2_median, nb_transactions"
STAGING_LOG = [f"ignore {TARGET}: 0", "error staging: 0", "append staging: 1"]
SWAP_LOG = [
    f"DELETE FROM {TARGET}",
    f"INSERT INTO {TARGET} ({COLUMNS}) SELECT {COLUMNS} FROM staging",
]
DROP_STAGING_LOG = ["DROP TABLE staging", "commit"]


class FakeDatabaseServer:
    def __init__(self) -> None:
        self.log = []
        self.properties = {}
        self.nb_staged = 1
        self.refused = "nothing"

    def record(self, entry: str) -> None:
        self.log.append(re.sub(r"\S+_load_\w+", "staging", entry))
        if entry.startswith(self.refused):
            raise ConnectionError(entry)


@pytest.fixture
def server(spark, monkeypatch) -> FakeDatabaseServer:
    server = FakeDatabaseServer()
    connection = MagicMock()

    def fake_jdbc_write(writer, url, table, mode, properties):
        server.properties = properties
        server.record(f"{mode} {table}: {writer._df.count()}")

    connection.createStatement().executeUpdate = server.record
    connection.commit, connection.rollback = (lambda: server.record("commit")), (
        lambda: server.record("rollback")
    )
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        lambda *_, **__: frame(spark, "n bigint", [(server.nb_staged,)]),
    )
    monkeypatch.setattr(DatabaseStore, "_connect", lambda _: connection)
    return server


@pytest.fixture
def publish(spark, tmp_path):
    lake = Lake(
        spark,
        str(tmp_path),
        "jdbc:postgresql://db.invalid/serving",
        {"user": "loader", "connectTimeout": "3"},
    )
    return lambda rows: overwrite_serving_table(
        catalog.PRICE_TREND, frame(spark, catalog.PRICE_TREND.ddl, rows), lake
    )


def test_valid_rows_are_staged_and_swapped_into_target_table(server, publish):
    assert publish(TREND) == 1
    assert server.log == [*STAGING_LOG, *SWAP_LOG, "commit", *DROP_STAGING_LOG]
    expected = {
        "user": "loader",
        "connectTimeout": "3",
        "options": "-c lock_timeout=60000",
    }
    assert expected.items() <= server.properties.items()


def test_failed_swap_is_rolled_back(server, publish):
    server.refused = "INSERT"
    with pytest.raises(ConnectionError):
        publish(TREND)
    assert server.log == [*STAGING_LOG, *SWAP_LOG, "rollback", *DROP_STAGING_LOG]


def test_load_aborts_on_duplicate_keys_or_staged_row_count_mismatch(server, publish):
    server.nb_staged = 2
    with pytest.raises(DuplicateKeyError):
        publish(TREND * 2)
    with pytest.raises(RowCountError):
        publish(TREND)
    assert server.log == [*STAGING_LOG, *DROP_STAGING_LOG]


def test_jdbc_partition_predicates_match_each_row_exactly_once(spark, monkeypatch):
    codes = [None, "", " 1", "01053", "1", "2A004", "89999", "9", "97411", "zzz"]
    stored_df = frame(
        spark,
        catalog.PRICE_TREND.ddl.replace("int,", "smallint,"),
        [{"code_commune": c} for c in codes],
    )

    def fake_jdbc_read(reader, url, table, predicates, properties):
        assert (table, len(predicates)) == (TARGET, 10)
        return stored_df.filter(
            " + ".join(f"int(({predicate}) IS TRUE)" for predicate in predicates)
            + " = 1"
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    result_df = DatabaseStore(spark, "jdbc:any:").read(catalog.PRICE_TREND)
    assert (
        result_df.schema == catalog.PRICE_TREND.schema
        and [row[0] for row in sorted_rows(result_df)] == codes
    )
