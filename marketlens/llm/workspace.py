"""Intermediate Parquet tables on the cluster's shared storage.

Unlike a checkpoint, a table supports column pruning and has size statistics. Spark therefore broadcasts
it only if it is small, and can split a skewed key when two tables are joined.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.sql import literal
from marketlens.operators.ranking import top_per_key
from marketlens.storage import files
from marketlens.storage.scratch import (
    ManagedFolder,
    create_scratch_folder,
    get_checkpoint_dir,
)

# A single row can be several megabytes, so start checking the row group size at the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}
# Packed numbers and hashes are large, unique values that gain nothing from dictionary encoding, min/max statistics
# or a higher compression level. Only a `shard` column is useful for data skipping.
PACKED_OPTIONS = {
    **PARQUET_OPTIONS,
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.column.statistics.enabled#shard": True,
}
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A task that reads a single shuffle partition writes a single bucket, which avoids a sort before the write.
BUCKET_PER_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}
# Extra candidate keys per bucket, so that uneven hashing does not leave a bucket with too few.
SPARE_KEYS = 32


@contextmanager
def _releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a job's shuffle files when it ends instead of waiting for garbage collection."""
    was_enabled = spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")


def write_table(rows: DataFrame, path: str, packed: bool = False) -> DataFrame:
    """Write `rows` as Parquet to a new directory and return a DataFrame that reads from it."""
    with _releasing_shuffles(rows.sparkSession):
        rows.write.options(**(PACKED_OPTIONS if packed else PARQUET_OPTIONS)).parquet(
            path
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files and DataFrames stay valid."""
    name = f"marketlens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout that lets packed tables be grouped by `key` without a shuffle.

    Spark supports bucketing only through its catalog, so each read or write temporarily registers a table.
    """

    key: str
    count: int

    @classmethod
    def like_shuffle(cls, spark: SparkSession, key: str) -> Self:
        """Create a spec with one bucket per shuffle partition, so a task gets no more keys than after a shuffle."""
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return cls(key, min(int(spark.conf.get(name)) for name in conf_keys))

    def keys_in_turn(self, spark: SparkSession, nb_keys: int) -> list[int]:
        """Return distinct integer keys that hash to the buckets round-robin. Consecutive keys would cause skew."""
        keys_per_bucket = math.ceil(nb_keys / self.count)
        candidates = spark.range(
            self.count * (2 * keys_per_bucket + SPARE_KEYS)
        ).selectExpr("int(id) AS key")
        hashed = candidates.selectExpr(
            "key", f"pmod(hash(key), {self.count}) AS bucket"
        )
        ranked = top_per_key(
            hashed, ["bucket"], ["key"], keys_per_bucket, "turn"
        ).select("turn", "bucket", "key")
        return [row.key for row in sorted(ranked.collect())[:nb_keys]]

    def write(self, rows: DataFrame, path: str) -> None:
        """Write `rows` to a new directory as a bucketed table. They should have just been grouped by the key."""
        spark = rows.sparkSession
        writer = rows.write.options(**PACKED_OPTIONS).bucketBy(self.count, self.key)
        with _releasing_shuffles(spark), _temporary_conf(
            spark, BUCKET_PER_TASK_CONF
        ), _temporary_table_name(spark) as name:
            writer.saveAsTable(name, "parquet", path=files.qualify_path(spark, path))

    def read(self, spark: SparkSession, path: str, ddl: str) -> DataFrame:
        """Read a table written with this bucket spec from `path` and its subdirectories."""
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({ddl}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {literal(files.qualify_path(spark, path))}"
            )
            return spark.table(name)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch table that is kept for the lifetime of the application."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, 'result')}/rows"
    )


class Workspace:
    """Context manager that tracks intermediate tables and deletes them on exit."""

    def __init__(self, packed: bool = False) -> None:
        self._packed = packed
        self._tables: list[tuple[DataFrame, ManagedFolder]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*(table for table, _ in self._tables))

    def store(self, rows: DataFrame) -> DataFrame:
        folder = ManagedFolder(
            rows.sparkSession, get_checkpoint_dir(rows.sparkSession), "step"
        )
        table = write_table(rows, f"{folder.until_exit()}/rows", self._packed)
        self._tables.append((table, folder))
        return table

    def store_in(self, buckets: BucketSpec, rows: DataFrame) -> DataFrame:
        folder = ManagedFolder(
            rows.sparkSession, get_checkpoint_dir(rows.sparkSession), "step"
        )
        buckets.write(rows, path := f"{folder.until_exit()}/rows")
        table = buckets.read(rows.sparkSession, path, rows.schema.toDDL())
        self._tables.append((table, folder))
        return table

    def release(self, *dfs: DataFrame) -> None:
        """Delete the given tables from this workspace. They must not be read afterwards."""
        for table, folder in self._tables:
            if any(table is df for df in dfs):
                folder.remove()
