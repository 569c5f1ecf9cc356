"""Apply retention policies by copying retained rows to a new location. Inputs are never modified."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from marketlens.operators.frames import union_with_label
from marketlens.session import run_concurrently

INDEFINITE, CURRENT = "indefinite", "current"


@dataclass(frozen=True)
class Retention:
    """A retention period: a number of days such as '730d', 'indefinite', or 'current' for the latest vintage."""

    keep: str
    time_column: str
    vintage_column: str = "year"

    def __post_init__(self) -> None:
        if self.keep not in (INDEFINITE, CURRENT) and self.days is None:
            raise ValueError(
                f"a retention is '<days>d', '{INDEFINITE}' or '{CURRENT}', got {self.keep!r}"
            )

    @property
    def days(self) -> int | None:
        return int(self.keep[:-1]) if re.fullmatch("[0-9]+d", self.keep) else None

    def keeps(self, df: DataFrame, as_of: datetime) -> Column:
        if self.keep == INDEFINITE:
            return lit(True)
        if self.keep == CURRENT:
            return (
                col(self.vintage_column) == df.agg(F.max(self.vintage_column)).scalar()
            )
        return col(self.time_column) >= as_of - timedelta(days=self.days)


# Retain raw data long enough to replay any build, and reports long enough to detect regressions.
STANDARD_POLICY = {
    "mutations": Retention("730d", "ingested_at", vintage_column="file_year"),
    "population_docs": Retention("730d", "ingested_at"),
    "income_docs": Retention("730d", "ingested_at"),
    "facility_docs": Retention("730d", "ingested_at"),
    "quality_reports": Retention("180d", "checked_at"),
}


def sweep(
    tables: Mapping[str, DataFrame],
    policy: Mapping[str, Retention],
    as_of: datetime,
    target: str,
) -> DataFrame:
    """Write each table's retained rows to `<target>/<name>.parquet`, which must not exist, and return row counts."""

    def apply_retention(name: str) -> DataFrame:
        df, retention = tables[name], policy[name]
        flagged_df = df.withColumn("_kept", retention.keeps(df, as_of).eqNullSafe(True))
        df.filter(retention.keeps(df, as_of)).write.parquet(f"{target}/{name}.parquet")
        return flagged_df.agg(
            lit(retention.days).cast("int").alias("retention_days"),
            count_if("_kept").alias("nb_kept"),
            count_if(~col("_kept")).alias("nb_expired"),
            F.min(when(col("_kept"), col(retention.time_column))).alias("oldest_kept"),
        )

    spark = next(iter(tables.values())).sparkSession
    summaries = run_concurrently(
        spark, [partial(apply_retention, name) for name in tables]
    )
    return union_with_label("table_name", dict(zip(tables, summaries)))
