"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def group_for_cogroup(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Re-alias all columns and group by `keys`. Spark rejects a cogroup as ambiguous if its sides share a column."""
    return df.toDF(*df.columns).groupBy(*keys)


def literal_rows(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a JSON literal, so that reading it requires no Python worker."""
    parsed = from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on its source files. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
