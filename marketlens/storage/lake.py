"""The data lake layout shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from marketlens.storage.database import Store, open_store
from marketlens.storage.progress import Progress
from marketlens.storage.scratch import create_scratch_folder
from marketlens.storage.stores import FolderStore, Table


@dataclass(frozen=True)
class Lake:
    """A data lake under one root folder. `serving` overrides the serving tables' location with a folder or JDBC URL."""

    spark: SparkSession
    root: str
    serving: str | None = None
    jdbc_options: Mapping[str, str] | None = field(default=None, repr=False)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary lake that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> FolderStore:
        return FolderStore(self.spark, f"{self.root}/silver")

    @property
    def gold(self) -> Store:
        return self.store_at(self.serving or f"{self.root}/gold")

    @property
    def audit(self) -> FolderStore:
        """The store for quarantined rows, statuses and work lists."""
        return FolderStore(self.spark, f"{self.root}/audit")

    @property
    def maintained(self) -> FolderStore:
        """The store for streaming checkpoints, streaming state and tables written only by streaming jobs."""
        return FolderStore(self.spark, f"{self.root}/maintained")

    @property
    def reports(self) -> str:
        return f"{self.root}/quality"

    def progress(self, job: str) -> Progress:
        return Progress(self.spark, f"{self.root}/runs/{job}")

    def store_at(self, location: str) -> Store:
        return open_store(self.spark, location, self.jdbc_options)

    def store(self, table: Table) -> Store:
        return self.gold if table.served else self.silver

    def holds(self, table: Table) -> bool:
        """Return whether the table exists. A database is assumed to contain all serving tables."""
        store = self.store(table)
        return not isinstance(store, FolderStore) or store.holds(table)

    def recover(self, table: Table) -> None:
        """Complete an interrupted table rewrite. Database writes are transactional and need no recovery."""
        if isinstance(store := self.store(table), FolderStore):
            store.recover(table)

    def read(self, table: Table) -> DataFrame:
        return self.store(table).read(table)

    def write(self, table: Table, df: DataFrame) -> int:
        return self.store(table).write(table, df)
