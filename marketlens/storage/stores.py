"""Table definitions and their storage as Parquet folders."""

import json
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, lit, pmod
from pyspark.sql.types import StructType

from marketlens.functions.sql import exprs, literal, aliased_columns, is_in, struct
from marketlens.session import run_concurrently
from marketlens.storage import files
from marketlens.storage.scratch import ManagedFolder

LOAD_TIME_COLUMN = "updated_at"
# Spark writes empty strings to the null partition; this sentinel value keeps them distinct from nulls.
EMPTY_TEXT_PARTITION = "__EMPTY_TEXT__"
ROWS_PER_FILE = 1_000_000
MAX_OBSERVED_FOLDERS = 100_000
STAGING, PENDING_PLAN = "_staging", "pending.json"

# A predicate on partition columns.
type Partitions = Column | str


class RowCountError(RuntimeError):
    """Raised when copied data does not have the expected row count."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, key and partitioning.

    A `served` table is stored with a load timestamp and exposed to applications as `published_as`.
    `small_folders` indicates that each partition has a bounded row count, such as one row per commune of a
    department. `derived` maps string partition columns that are not in the schema to their SQL expressions.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    served: bool = False
    published_as: str | None = None
    small_folders: bool = False
    derived: Mapping[str, str] = field(default_factory=dict, hash=False)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the declared columns in schema order, followed by any `extra_columns`."""
        casts = (
            f"cast({column.name} as {column.dataType.simpleString()}) as {column.name}"
            for column in self.schema
        )
        return df.selectExpr(*casts, *extra_columns)

    def for_storage(self, df: DataFrame) -> DataFrame:
        conformed_df = self.conform(df).withColumns(exprs(**self.derived))
        return (
            conformed_df.withColumn(LOAD_TIME_COLUMN, current_timestamp())
            if self.served
            else conformed_df
        )

    @property
    def partition(self) -> str:
        """SQL expression for the JSON string that identifies a row's partition."""
        return f"to_json({struct(*self.partition_by)})"

    def partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of each non-empty partition. Collects one entry per partition to the driver."""
        counts_df = (
            df.withColumns(exprs(**self.derived)).groupBy(*self.partition_by).count()
        )
        return dict(
            counts_df.filter("count > 0").selectExpr(self.partition, "count").collect()
        )

    def within(self, partitions: Iterable[str]) -> Partitions:
        """Return a predicate that prunes a scan to the given partitions."""
        return is_in(self.partition, partitions)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition for writing. A single partition column yields few partitions, so any task may write to all."""
        if len(self.partition_by) < 2:
            return df
        return (
            distribute_small_partitions(df, self.partition_by)
            if self.small_folders
            else rebalance_by_partition(df, self.partition_by)
        )


class RowCounter:
    """Counts rows with an observation while a job reads them, avoiding an extra scan."""

    def __init__(self, df: DataFrame) -> None:
        self._unobserved = df
        self._observation = Observation()
        self.rows = df.observe(self._observation, expr("count(*) AS nb_rows"))

    def total(self) -> int:
        """Return the row count. Call only after the observed job has finished."""
        try:
            return self._observation.get["nb_rows"]
        except (Py4JJavaError, KeyError):
            # Spark loses the observation when it prunes a branch of the plan that turned out to be empty.
            return self._unobserved.count()


class PartitionRowCounter:
    """Counts rows per value of the SQL expression `folder` while a job reads them.

    Observations do not support grouping, so this uses `approx_top_k`. Its counts are exact only while it has
    capacity for every distinct value, and are used only in that case.
    """

    def __init__(self, df: DataFrame, folder: str) -> None:
        self._folders = df.select(*aliased_columns(folder=folder))
        self._observation = Observation()
        counts_expr = (
            f"approx_top_k({folder}, {MAX_OBSERVED_FOLDERS}, {MAX_OBSERVED_FOLDERS})"
        )
        self.rows = df.observe(
            self._observation,
            *aliased_columns(
                nb_folders=f"size(collect_set({folder}))", counts=counts_expr
            ),
        )

    def totals(self) -> dict[str, int]:
        """Return per-partition counts, rescanning if no exact ones were observed. Call after the job has finished."""
        with suppress(Py4JJavaError, KeyError):
            if (metrics := self._observation.get)["nb_folders"] <= MAX_OBSERVED_FOLDERS:
                return dict(metrics["counts"])
        return dict(self._folders.groupBy("folder").count().collect())


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance on the partition columns to avoid small files; Spark splits oversized partitions."""
    return df.hint("rebalance", *partition_by)


def distribute_small_partitions(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Distribute many small partitions across all cores, since file creation dominates the write cost."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_by
    )


def partition_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions present in `df`."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )


class Snapshot(NamedTuple):
    path: str
    nb_rows: int


def overwrite_snapshot(
    df: DataFrame, folder: str, file_format: str, **options: str
) -> Snapshot:
    """Overwrite the previous snapshot in a folder, leaving its other contents untouched.

    The snapshot is written as a single partition, because Spark swaps a partition in only once it is completely
    written, whereas overwriting the folder would empty it first.
    """
    counter = RowCounter(df)
    path = f"{folder}/snapshot=current"
    snapshot_df = counter.rows.withColumn("snapshot", lit("current"))
    partition_writer(snapshot_df, ["snapshot"]).save(folder, file_format, **options)
    nb_rows = counter.total()
    if nb_rows == 0:
        df.limit(0).write.save(path, file_format, mode="overwrite", **options)
    return Snapshot(path, nb_rows)


def _replace_partition_values(
    table: Table, df: DataFrame, old: str, new: str
) -> DataFrame:
    return df.replace(old, new, list(table.partition_by)) if table.partition_by else df


def _repartition_into_files(
    table: Table, df: DataFrame, nb_files: Mapping[str, int]
) -> DataFrame:
    """Distribute each partition evenly over one task per output file, sorted by key."""
    offsets = accumulate(nb_files.values(), initial=0)
    task_ranges = {
        partition: [offset, count]
        for (partition, count), offset in zip(nb_files.items(), offsets)
    }
    task_range = expr(
        f"from_json({literal(json.dumps(task_ranges))}, 'map<string, array<int>>')[{table.partition}]"
    )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nb_tasks = max(
        [1, min(sum(nb_files.values()), shuffle_partitions), *nb_files.values()]
    )
    repartitioned_df = df.repartitionById(
        nb_tasks,
        (task_range[0] + pmod(F.hash(*(table.key or table.columns)), task_range[1]))
        % nb_tasks,
    )
    return repartitioned_df.sortWithinPartitions(*table.partition_by, *table.key)


@dataclass(frozen=True)
class FolderStore:
    """Stores each table in its own Parquet folder."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def holds(self, table: Table) -> bool:
        """Return whether a write to the table has ever completed."""
        return files.exists(self.spark, self._description(table))

    def as_stored(self, table: Table) -> Table:
        """Return the table definition, using the stored schema if it extends the declared columns."""
        stored_table = replace(
            table, ddl=files.read_json(self.spark, self._description(table))["columns"]
        )
        return stored_table if set(stored_table.columns) > set(table.columns) else table

    def read(self, table: Table, partitions: Partitions = "true") -> DataFrame:
        """Read with the declared schema, so that department '01' stays a string."""
        return self._scan(table, partitions).selectExpr(*table.columns)

    def read_undeclared(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def data_files(self, table: Table, partitions: Partitions = "true") -> DataFrame:
        """Return the partition columns and `nb_rows` of each non-empty `file`, without reading data columns."""
        df = self._scan(table, partitions, file="_metadata.file_path")
        return df.groupBy(*table.partition_by, "file").agg(
            *aliased_columns(nb_rows="count(*)")
        )

    def write(
        self, table: Table, df: DataFrame, replacing: Partitions | None = None
    ) -> int:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned or served.

        Partitions that match `replacing` but receive no rows are truncated. Returns the number of rows
        written. A failed write leaves the existing data readable.
        """
        self.recover(table)
        return self._overwrite(
            table,
            table.arranged(table.for_storage(df)),
            "true" if table.served else replacing,
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append to a partitioned table. Each file is added atomically, but an interruption can leave some out.

        Spark's append mode is avoided because it could also commit temporary files left by an interrupted append.
        """
        self.recover(table)
        staging = ManagedFolder(self.spark, f"{self.path(table)}/{STAGING}", "append")
        sorted_df = table.arranged(table.for_storage(df)).sortWithinPartitions(
            *table.partition_by, *table.key
        )
        encoded_df = _replace_partition_values(
            table, sorted_df, "", EMPTY_TEXT_PARTITION
        )
        encoded_df.write.partitionBy(*table.partition_by).parquet(
            f"{staging.path}/rows"
        )
        for file in files.iter_matches(
            self.spark, f"{staging.path}/rows/{'*/' * len(table.partition_by)}*.parquet"
        ):
            files.rename(
                self.spark,
                file,
                f"{self.path(table)}/{file.partition(f'{staging.name}/rows/')[2]}",
            )
        staging.remove()
        self._describe(table)

    def rewrite(
        self,
        table: Table,
        partitions: Collection[str],
        df: DataFrame,
        rows_per_file: int = ROWS_PER_FILE,
        expected_sizes: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the given partitions with rows derived from them, in no more files than their size requires.

        The rows are staged and counted before any existing file is deleted, so `recover` can complete the rewrite.
        """
        staging = ManagedFolder(self.spark, f"{self.path(table)}/{STAGING}", "rewrite")
        try:
            table.conform(df).write.parquet(f"{staging.path}/rows")
            sizes = table.partition_sizes(
                self.spark.read.schema(table.ddl).parquet(f"{staging.path}/rows")
            )
            if expected_sizes not in (None, sizes):
                raise RowCountError(
                    f"{table.name} would have {sizes} rows instead of {expected_sizes}"
                )
        except Exception:
            staging.remove()
            raise
        nb_files = {
            partition: math.ceil(sizes.get(partition, 0) / rows_per_file)
            for partition in partitions
        }
        files.write_json(self.spark, f"{staging.path}/{PENDING_PLAN}", nb_files)
        self._finish_rewrite(table, staging.path)
        staging.remove()

    def recover(self, table: Table) -> None:
        """Complete any interrupted rewrite. Every job that modifies a table calls this first."""
        for plan_path in list(
            files.iter_matches(
                self.spark, f"{self.path(table)}/{STAGING}/*/{PENDING_PLAN}"
            )
        ):
            self._finish_rewrite(table, plan_path.rpartition("/")[0])

    def _finish_rewrite(self, table: Table, copy: str) -> None:
        nb_files = files.read_json(self.spark, f"{copy}/{PENDING_PLAN}")
        staged_df = self.spark.read.parquet(f"{copy}/rows")
        # Use the staged schema: the job that staged the rows may have declared more columns than this one.
        df = replace(table, ddl=staged_df.schema.toDDL()).for_storage(staged_df)
        empty_partitions = [
            partition for partition, count in nb_files.items() if count == 0
        ]
        self._overwrite(
            table,
            _repartition_into_files(table, df, nb_files),
            table.within(empty_partitions) if empty_partitions else None,
        )
        files.rename(self.spark, f"{copy}/{PENDING_PLAN}", f"{copy}/done.json")

    def _overwrite(
        self, table: Table, df: DataFrame, replacing: Partitions | None
    ) -> int:
        if table.partition_by:
            existing_files = (
                []
                if replacing is None or not self.holds(table)
                else self._one_file_each(table, replacing)
            )
            counter = RowCounter(
                _replace_partition_values(table, df, "", EMPTY_TEXT_PARTITION)
            )
            partition_writer(counter.rows, table.partition_by).parquet(self.path(table))
            nb_rows = counter.total()
            empty_df = df.drop(*table.partition_by).limit(0)
            stale_folders = (
                file.rpartition("/")[0]
                for file in existing_files
                if files.exists(self.spark, file)
            )
            run_concurrently(
                self.spark,
                [
                    partial(empty_df.write.parquet, folder, "overwrite")
                    for folder in stale_folders
                ],
            )
        else:
            nb_rows = overwrite_snapshot(df, self.path(table), "parquet").nb_rows
        self._describe(table)
        return nb_rows

    def _one_file_each(self, table: Table, partitions: Partitions) -> list[str]:
        first_files_df = (
            self.data_files(table, partitions)
            .groupBy(*table.partition_by)
            .agg(*aliased_columns(file="min(file)"))
        )
        return [unquote(row.file) for row in first_files_df.collect()]

    def _scan(
        self, table: Table, partitions: Partitions, **extra_columns: str
    ) -> DataFrame:
        schema = ", ".join(
            [table.ddl, *(f"{column} string" for column in table.derived)]
        )
        stored_df = (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .withColumns(exprs(**extra_columns))
        )
        return _replace_partition_values(
            table, stored_df, EMPTY_TEXT_PARTITION, ""
        ).filter(partitions)

    def _describe(self, table: Table) -> None:
        with suppress(FileExistsError):
            files.write_json(
                self.spark,
                self._description(table),
                {"columns": table.ddl, "key": table.key},
            )

    def _description(self, table: Table) -> str:
        return f"{self.path(table)}/_table.json"
