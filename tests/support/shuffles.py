"""Helpers for measuring shuffle size in a local Spark session."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for folder in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(folder).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def measure_shuffle_bytes[T](
    spark: SparkSession, job: Callable[[], T]
) -> tuple[T, int]:
    """Run a job and return its result and the total bytes of new shuffle files left on disk."""
    existing_files = _get_shuffle_file_sizes(spark)
    result = job()
    return result, sum(
        size
        for path, size in _get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )
