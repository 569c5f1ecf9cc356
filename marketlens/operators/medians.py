"""Exact medians from value counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marketlens.functions.sql import call, exprs, aliased_columns, only_if, struct
from marketlens.operators.frames import estimate_size_bytes
from marketlens.operators.joins import join_copartitioned, lookup_join
from marketlens.storage.scratch import materialize

# Up to this total input size, each key's value counts can be sorted in one task, which saves three shuffles.
MAX_BYTES_SORTED_WHOLE = 256 * 2**20
# Monotonic log-scale bucket index. Each bucket is about 0.8 percent wide.
BUCKET_EXPR = "floor(signum(value) * log1p(abs(value)) * 128)"


def lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    count_col: str,
    mean: str | None = None,
    few_keys: bool = False,
) -> DataFrame:
    """Return the row count and each measure's lower median (ascending rank ceil(n / 2)) per key.

    Rows are first aggregated into value counts, shuffling on key *and* value to spread a skewed key
    across the cluster. A fine-grained histogram then identifies the bucket containing the median,
    and only that bucket is sorted. Measures must be non-null doubles. `mean` optionally names an
    output column for the mean of the first measure.

    Set `few_keys` when there are few keys with many rows each. The input is then scanned twice: once to
    aggregate the buckets directly, and once to count and shuffle only the values in each median's bucket.
    """
    values = df.selectExpr(
        *keys, f"posexplode({call('array', measures.values())}) AS (measure, value)"
    )
    value_counts = values.groupBy(*keys, "measure", "value").agg(
        *aliased_columns(times="count(*)", amount="count(*) * value")
    )
    if few_keys:
        medians = _medians_in_two_passes(values, keys)
    elif estimate_size_bytes(df) <= MAX_BYTES_SORTED_WHOLE:
        medians = _locate_medians(value_counts, keys, "value")
    else:
        medians = _medians_by_bucket(value_counts, keys)
    agg_exprs = {
        name: f"min({only_if(f'measure = {i}', 'value')})"
        for i, name in enumerate(measures)
    }
    agg_exprs |= {count_col: "max(n)", **({mean: "max(total / n)"} if mean else {})}
    return medians.groupBy(*keys).agg(*aliased_columns(**agg_exprs))


def _locate_medians(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Find each median's value or bucket, adding the key's `n` and `total` and its row count `above` the median."""
    # A key's measures are sorted consecutively, so measure i occupies positions i * n + 1 to (i + 1) * n.
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY measure, {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_counts = counts.selectExpr(
        "*",
        f"sum(times) OVER ({window_prefix} CURRENT ROW) AS reached",
        f"sum(if(measure = 0, times, 0)) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n",
        f"sum(if(measure = 0, amount, 0)) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total",
    )
    rows_above_median = exprs(above="reached - (measure * n + (n + 1) div 2)")
    return cumulative_counts.withColumns(rows_above_median).filter(
        "above BETWEEN 0 AND times - 1"
    )


def _medians_by_bucket(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    bucketed = value_counts.withColumns(
        exprs(place=struct(*keys, "measure", bucket=BUCKET_EXPR))
    )
    bucket_totals = (
        bucketed.groupBy("place")
        .agg(*aliased_columns(times="sum(times)", amount="sum(amount)"))
        .select("*", "place.*")
    )
    median_buckets = _locate_medians(bucket_totals, keys, "bucket").select(
        "place", "n", "total", "above"
    )
    return _median_within_bucket(
        join_copartitioned(bucketed, median_buckets, ["place"], "inner")
    )


def _medians_in_two_passes(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    bucketed = values.withColumns(exprs(bucket=BUCKET_EXPR))
    join_key = exprs(place=struct(*keys, "measure", "bucket"))
    bucket_totals = bucketed.groupBy(*keys, "measure", "bucket").agg(
        *aliased_columns(times="count(*)", amount="sum(value)")
    )
    median_buckets = materialize(
        _locate_medians(bucket_totals, keys, "bucket")
        .withColumns(join_key)
        .select("place", "n", "total", "above")
    )
    candidates = lookup_join(bucketed.withColumns(join_key), median_buckets, ["place"])
    return _median_within_bucket(
        candidates.groupBy(*median_buckets.columns, "value")
        .agg(*aliased_columns(times="count(*)"))
        .select("*", "place.*")
    )


def _median_within_bucket(value_counts: DataFrame) -> DataFrame:
    num_greater = "sum(times) OVER (PARTITION BY place ORDER BY value DESC ROWS UNBOUNDED PRECEDING) - times"
    return value_counts.withColumns(exprs(greater=num_greater)).filter(
        "above - greater BETWEEN 0 AND times - 1"
    )
