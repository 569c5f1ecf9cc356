"""Iterative outlier removal with the 1.5 * IQR rule, in a fixed number of shuffles.

Trimming only removes values from the two ends of a sorted group, so every iteration can binary
search a histogram of the values without rescanning the rows. The histogram is built by a regular
aggregation, and its size is bounded by the value range rather than the row count.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketlens.functions.sql import aliased_columns

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "nb_values bigint, nb_kept bigint, nb_passes int, lowest bigint, highest bigint, total bigint"


def trim_until_stable(
    df: DataFrame, keys: Sequence[str], value_column: str, min_values: int
) -> DataFrame:
    """Remove outliers per key until convergence and return summary statistics of the remaining values.

    `value_column` must contain positive integers. Groups with fewer than `min_values` values are not trimmed.
    """
    bins = df.groupBy(*keys, *aliased_columns(value=value_column)).count()
    schema = f"{bins.select(*keys).schema.toDDL()}, {SUMMARY_SCHEMA}"
    sorted_bins = bins.repartition(*keys).sortWithinPartitions(*keys, "value")
    return sorted_bins.mapInArrow(
        partial(_trim_batches, keys=list(keys), min_values=min_values), schema
    )


def _group_starts(bins: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    encoded_keys = (
        bins[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        for key in keys
    )
    return np.flatnonzero(
        np.logical_or.reduce(
            [np.diff(column, prepend=-1) != 0 for column in encoded_keys]
        )
    )


def _trim_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], min_values: int
) -> Iterator[pa.RecordBatch]:
    """Trim sorted batches, buffering the last group of each because it may continue in the next batch."""
    buffer = []
    for batch in batches:
        if last_start := _group_starts(batch, keys)[-1]:
            yield _trim_groups(
                pa.concat_batches([*buffer, batch[:last_start]]), keys, min_values
            )
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield _trim_groups(pa.concat_batches(buffer), keys, min_values)


def _trim_groups(
    bins: pa.RecordBatch, keys: list[str], min_values: int
) -> pa.RecordBatch:
    """Trim a batch of complete groups and return one summary row per group.

    Values are offset by group to form a single sorted array. Each group retains the bins in `[low, high)`.
    """
    values = bins["value"].to_numpy()
    counts = bins["count"].to_numpy()
    low = _group_starts(bins, keys)
    high = np.append(low[1:], len(bins))
    offset_values = values + np.repeat(np.arange(len(low)) * values.max(), high - low)
    prefix_counts = np.concatenate([[0], counts.cumsum()])
    nb_values = prefix_counts[high] - prefix_counts[low]
    nb_passes = np.zeros(len(low), np.int32)

    while True:
        n = prefix_counts[high] - prefix_counts[low]
        q1, q3 = (
            offset_values[
                np.searchsorted(prefix_counts, prefix_counts[low] + (k * n + 3) // 4)
                - 1
            ]
            for k in (1, 3)
        )
        iqr_margin = 3 * (q3 - q1) // 2
        new_low = np.maximum(low, np.searchsorted(offset_values, q1 - iqr_margin))
        new_high = np.minimum(
            high, np.searchsorted(offset_values, q3 + iqr_margin, side="right")
        )
        should_trim = (n >= min_values) & (new_high - new_low < high - low)
        if not should_trim.any():
            break
        low, high = np.where(should_trim, new_low, low), np.where(
            should_trim, new_high, high
        )
        nb_passes += should_trim

    prefix_sums = np.concatenate([[0], (values * counts).cumsum()])
    return pa.record_batch(
        {
            **{key: bins[key].take(low) for key in keys},
            "nb_values": nb_values,
            "nb_kept": n,
            "nb_passes": nb_passes,
            "lowest": values[low],
            "highest": values[high - 1],
            "total": prefix_sums[high] - prefix_sums[low],
        }
    )
