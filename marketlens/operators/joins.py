"""Join strategies for cases that Spark's planner handles poorly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from marketlens.functions.sql import call, case, exprs, identifier

MAX_SKEWED_KEYS = 10_000
ROWS_PER_SALT = 100_000
MAX_BROADCAST_BYTES = 64 * 2**20


def join_copartitioned(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join two DataFrames that are already partitioned by the join keys, avoiding an exchange."""
    return left.join(right.hint("merge"), list(keys), how)


def salted_join(
    rows: DataFrame,
    answers: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join of skewed `rows` to `answers`, which has few rows per key.

    Each skewed key gets salt values in proportion to its row count, and its `answers` are replicated per salt.
    Only the top `MAX_SKEWED_KEYS` keys are broadcast. Any other key is joined unsalted and accounts for at most
    1 / `MAX_SKEWED_KEYS` of the rows. Rows with a null join key never match and are spread across partitions.
    """
    keys, keys_not_null = list(keys), " AND ".join(f"{key} IS NOT NULL" for key in keys)
    skewed_counts = (
        rows.filter(keys_not_null)
        .groupBy(*keys)
        .count()
        .filter(f"count > {rows_per_slice}")
    )
    top_skewed_keys = skewed_counts.orderBy(desc("count"), *keys).limit(MAX_SKEWED_KEYS)
    salt_counts = broadcast(
        top_skewed_keys.selectExpr(
            *keys, f"int(ceil(count / {rows_per_slice})) AS _slices"
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(salt_counts, keys, "left")
            .withColumns(exprs(_slice=salt_expr))
            .drop("_slices")
        )

    # The partition ID spreads out duplicate rows. Unlike a random salt, this hash is stable across task retries.
    row_hash = call("hash", ["spark_partition_id()", *map(identifier, rows.columns)])
    left = with_salt(
        rows,
        case(
            {"_slices IS NOT NULL": f"pmod({row_hash}, _slices)", keys_not_null: "0"},
            otherwise=row_hash,
        ),
    )
    right = with_salt(answers, "explode(sequence(0, coalesce(_slices, 1) - 1))")
    return left.join(right, [*keys, "_slice"], how).drop("_slice")


def lookup_join(
    rows: DataFrame,
    answers: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast `answers` if its measured size fits `max_bytes`, to avoid shuffling `rows`; otherwise salt the join.

    `answers` is read twice and should be stored or checkpointed.
    """
    size_bytes = answers.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes <= max_bytes:
        return rows.join(broadcast(answers), list(keys), how)
    return salted_join(rows, answers, keys, how)
