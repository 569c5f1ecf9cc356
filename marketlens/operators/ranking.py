"""Top-N selection and deduplication per key.

Spark pushes a small limit on `row_number` below the shuffle, so each task shuffles only its top
rows per key, even when one key accounts for most of the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.functions.sql import aliased_columns


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int, rank_col: str
) -> DataFrame:
    """Return the top `size` rows per key, ranked from 1 in `rank_col`. `order` takes SQL ORDER BY expressions."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return df.selectExpr("*", f"{row_number} AS {rank_col}").filter(
        f"{rank_col} <= {size:d}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deterministically keep the first row per key, ordering by the other columns ascending with nulls last."""
    return first_per_key(
        df, [key], [f"{name} NULLS LAST" for name in df.columns if name != key]
    )


def latest_year_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the latest year for each key. Assumes one row per key and year.

    Using an aggregate tells Spark that the keys are unique, so it can eliminate an unused left join to the result.
    """
    return df.groupBy(key).agg(
        *aliased_columns(
            **{name: f"max_by({name}, year)" for name in df.columns if name != key}
        )
    )
