"""JDBC-backed storage for declared tables."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from marketlens.storage.scratch import materialize
from marketlens.storage.stores import FolderStore, RowCountError, Table

# Time out after 10 seconds when connecting, and after one minute when waiting for a lock.
POSTGRESQL_OPTIONS = {
    "driver": "org.postgresql.Driver",
    "connectTimeout": "10",
    "options": "-c lock_timeout=60000",
}
# Keys are codes that start with a digit, so these boundaries split a read into ten partitions.
KEY_RANGE_BOUNDARIES = "123456789"


@dataclass(frozen=True)
class DatabaseStore:
    """A JDBC store that keeps each table under its published name. `options` holds JDBC options such as credentials."""

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def read(self, table: Table) -> DataFrame:
        """Read a table in parallel by key range. The ranges cover all values, including nulls and invalid codes."""
        key = table.key[0]
        predicates = [
            f"{key} IS NULL OR {key} < '{KEY_RANGE_BOUNDARIES[0]}'",
            *(
                f"{key} >= '{low}' AND {key} < '{high}'"
                for low, high in pairwise(KEY_RANGE_BOUNDARIES)
            ),
            f"{key} >= '{KEY_RANGE_BOUNDARIES[-1]}'",
        ]
        return table.conform(
            self.read_undeclared(table.published_as or table.name, predicates)
        )

    def read_undeclared(
        self, name: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read one partition per predicate. Without predicates, Spark's `partitionColumn` option can split the read."""
        properties = self._properties(fetchsize="10000")
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=properties
        )

    def write(self, table: Table, df: DataFrame) -> int:
        """Load a staging table, then replace the target's rows in one transaction. The target is created if missing.

        Column types, indexes, grants and comments are preserved, as are the existing rows if the load fails.
        """
        name = table.published_as or table.name
        output = materialize(table.for_storage(df))
        staging = f"{name}_load_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(output.columns)
        nb_rows = output.count()
        properties = self._properties(numPartitions=str(self.max_connections))
        output.limit(0).write.jdbc(self.url, name, mode="ignore", properties=properties)
        output.limit(0).write.jdbc(
            self.url, staging, mode="error", properties=properties
        )
        try:
            output.write.jdbc(self.url, staging, mode="append", properties=properties)
            # A task that is retried after committing inserts duplicate rows.
            [nb_staged] = self.read_undeclared(
                f"(SELECT count(*) AS n FROM {staging}) staged"
            ).first()
            if nb_staged != nb_rows:
                raise RowCountError(
                    f"{nb_staged} rows were staged for {name} instead of {nb_rows}"
                )
            self._transaction(
                f"DELETE FROM {name}",
                f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging}",
            )
        finally:
            self._transaction(f"DROP TABLE {staging}")
        return nb_rows

    def _transaction(self, *statements: str) -> None:
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties())
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _properties(self, **settings: str) -> dict[str, str]:
        dialect_options = (
            POSTGRESQL_OPTIONS if self.url.startswith("jdbc:postgresql:") else {}
        )
        return {**dialect_options, **settings, **self.options}


type Store = FolderStore | DatabaseStore


def open_store(
    spark: SparkSession, location: str, jdbc_options: Mapping[str, str] | None = None
) -> Store:
    """Return a `DatabaseStore` for a JDBC URL, otherwise a `FolderStore`."""
    if location.startswith("jdbc:"):
        return DatabaseStore(spark, location, jdbc_options or {})
    return FolderStore(spark, location)
