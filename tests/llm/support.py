"""Synthetic corpora and pure-Python reference implementations for the tests."""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.llm.tasks import arrow_schema

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "id size count rank kept score copies component digest key token window start shard run block notice".split()


def frame(
    spark: SparkSession,
    rows,
    ddl: str = "doc_id bigint, text string",
    partitions: int = 3,
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose name collisions in the operators."""
    schema = arrow_schema(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns({name: lit("x") for name in CONFLICTING_COLUMN_NAMES})
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.collect()
    values_by_id = {
        row[0]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def generate_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def find_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
