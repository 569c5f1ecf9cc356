from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from marketlens.session import run_concurrently
from marketlens.storage import files, merges, scratch
from marketlens.storage.compaction import compact
from marketlens.storage.merges import upsert
from marketlens.storage.progress import Progress
from marketlens.storage.stores import FolderStore, RowCountError, Table
from tests.support.comparison import sorted_rows
from tests.support.rows import get_file_mtimes, frame

DDL = "k string, part string, n int"
UNPARTITIONED_TABLE = Table("whole", DDL, ("k",), served=True)
PARTITIONED_TABLE = Table("partitioned", DDL, ("k",), partition_by=("part",))


def test_partition_values_round_trip(spark, lake):
    rows = [
        ("a", "01", 1),
        ("b", "1", 2),
        ("c", "", 3),
        ("d", None, 4),
        ("e", "a/b=c", 5),
    ]
    assert lake.write(PARTITIONED_TABLE, frame(spark, DDL, rows)) == 5
    assert sorted_rows(lake.read(PARTITIONED_TABLE)) == rows


def test_serving_table_is_fully_overwritten_and_timestamped(spark, lake):
    lake.write(UNPARTITIONED_TABLE, frame(spark, DDL, [("a", "x", 1), ("b", "y", 2)]))
    assert (
        lake.write(
            UNPARTITIONED_TABLE,
            frame(spark, "n bigint, k string, part string", [(3, "c", "x")]),
        )
        == 1
    )
    assert sorted_rows(lake.read(UNPARTITIONED_TABLE)) == [("c", "x", 3)]
    stored_df = lake.gold.read_undeclared(UNPARTITIONED_TABLE.name)
    assert (
        dict(stored_df.dtypes)["n"] == "int"
        and stored_df.first().updated_at is not None
    )
    assert lake.write(UNPARTITIONED_TABLE, frame(spark, DDL, [])) == 0
    assert sorted_rows(lake.read(UNPARTITIONED_TABLE)) == []


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_failed_write_preserves_existing_rows(spark, lake, table):
    lake.write(table, frame(spark, DDL, [("a", "x", 1)]))
    with pytest.raises(PySparkException):
        lake.write(
            table,
            spark.range(9).selectExpr(
                "'b' AS k", "'x' AS part", "if(id < 8, 1, raise_error('lost')) n"
            ),
        )
    assert sorted_rows(lake.read(table)) == [("a", "x", 1)]


def test_write_clears_replaced_partitions_without_new_rows(spark, lake):
    lake.write(
        PARTITIONED_TABLE,
        frame(
            spark,
            DDL,
            [(part or "-", part, 1) for part in ("a/b %", "", None, "x", "y")],
        ),
    )
    lake.silver.write(
        PARTITIONED_TABLE,
        frame(spark, DDL, [("new", "x", 2)]),
        replacing="part IS DISTINCT FROM 'y'",
    )
    assert sorted_rows(lake.read(PARTITIONED_TABLE)) == [("new", "x", 2), ("y", "y", 1)]


INITIAL_ROWS = [("a", "x", 1), ("b", "x", 2), ("c", "y", 3), ("d", None, 4)]
ROWS_AFTER_UPSERT = [
    ("a", "x", 9),
    ("b", "x", 2),
    ("c", "y", 3),
    ("e", "z", 5),
    ("f", "y", 6),
]


@pytest.fixture
def store(spark, lake) -> FolderStore:
    upsert(lake.silver, PARTITIONED_TABLE, frame(spark, DDL, INITIAL_ROWS).coalesce(1))
    return lake.silver


def make_second_batch(spark):
    rows = [
        ("a", "x", 9, False),
        ("d", None, 4, True),
        ("e", "z", 5, False),
        ("f", "y", 6, False),
        ("g", "y", 7, True),
    ]
    return frame(spark, f"{DDL}, deleted boolean", rows)


def data_files(store: FolderStore, part: str = "*") -> dict[Path, int]:
    return {
        path: mtime
        for path, mtime in get_file_mtimes(store.root).items()
        if path.match(f"partitioned/part={part}/*")
    }


def simulate_crash_with_partition_loss(store: FolderStore, part: str):
    def crash(*_):
        for path in data_files(store, part):
            path.unlink()
        raise ConnectionError

    return crash


def test_upsert_is_idempotent_and_does_not_rewrite_insert_only_partitions(spark, store):
    insert_only_partition_files = data_files(store, "y")
    upsert(store, PARTITIONED_TABLE, make_second_batch(spark))
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == ROWS_AFTER_UPSERT
    assert (
        insert_only_partition_files
        and insert_only_partition_files.items() < data_files(store, "y").items()
    )
    files_after_upsert = data_files(store)
    for changes_df in (make_second_batch(spark), frame(spark, DDL, [])):
        upsert(store, PARTITIONED_TABLE, changes_df)
    assert data_files(store) == files_after_upsert


def test_interrupted_upsert_recovers_lost_partition_from_staging(
    spark, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            "marketlens.storage.stores.partition_writer",
            simulate_crash_with_partition_loss(store, "x"),
        )
        upsert(store, PARTITIONED_TABLE, make_second_batch(spark))
    upsert(store, PARTITIONED_TABLE, make_second_batch(spark))
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == ROWS_AFTER_UPSERT


def test_repeated_upserts_keep_file_count_bounded(spark, store, monkeypatch):
    monkeypatch.setattr(merges, "SPARE_FILES", 1)
    for i in range(3):
        upsert(store, PARTITIONED_TABLE, frame(spark, DDL, [(str(i), "x", i)]))
        assert len(data_files(store, "x")) <= 2
    assert store.read(PARTITIONED_TABLE).count() == len(INITIAL_ROWS) + 3


def test_compaction_recovers_from_interruption_and_skips_already_compact_partitions(
    spark, store, monkeypatch
):
    extra_rows = [
        (str(i), part, i) for i, part in enumerate(["x"] * 7 + [None, "", ""])
    ]
    store.append(
        PARTITIONED_TABLE, frame(spark, DDL, extra_rows).repartitionByRange(10, "n")
    )
    compact_partition_files = data_files(store, "y")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            "marketlens.storage.stores.partition_writer",
            simulate_crash_with_partition_loss(store, "x"),
        )
        compact(store, PARTITIONED_TABLE, rows_per_file=5)
    layout_df = compact(store, PARTITIONED_TABLE, rows_per_file=5)
    assert (
        sorted_rows(store.read(PARTITIONED_TABLE)) == sorted(INITIAL_ROWS + extra_rows)
        and data_files(store, "y") == compact_partition_files
    )
    assert sorted_rows(layout_df.drop("partition")) == [
        (1, 1, False),
        (2, 1, False),
        (2, 1, False),
        (9, 2, False),
    ]


def test_compaction_preserves_columns_missing_from_declared_schema(spark, store):
    store.append(PARTITIONED_TABLE, frame(spark, DDL, [("e", "x", 5)]))
    assert (
        compact(store, replace(PARTITIONED_TABLE, ddl="k string, part string"))
        .filter("compacted")
        .count()
        == 1
    )
    assert sorted_rows(store.read(PARTITIONED_TABLE)) == [*INITIAL_ROWS, ("e", "x", 5)]


def test_rewrite_preserves_existing_files_on_row_count_mismatch(spark, store):
    original_files = data_files(store)
    partition_sizes = PARTITIONED_TABLE.partition_sizes(store.read(PARTITIONED_TABLE))
    with pytest.raises(RowCountError):
        store.rewrite(
            PARTITIONED_TABLE,
            partition_sizes,
            frame(spark, DDL, INITIAL_ROWS[1:]),
            expected_sizes=partition_sizes,
        )
    store.recover(PARTITIONED_TABLE)
    assert data_files(store) == original_files


def test_completed_step_is_not_rerun(spark, tmp_path):
    with pytest.raises(ZeroDivisionError):
        Progress(spark, str(tmp_path)).once("step", lambda: 1 / 0)
    assert Progress(spark, str(tmp_path)).once("step", lambda: {"é": 1}) == {"é": 1}
    assert Progress(spark, str(tmp_path)).once("step", lambda: 1 / 0) == {"é": 1}


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/note.json", 1)
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{tmp_path}/note.json", 2)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.create_scratch_folder(spark, "test").startswith(checkpoint_dir)
    assert scratch.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
