"""Spark session setup for the CLI and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep partition values such as department '01' as strings, even in tables without a declared schema.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # A refresh generates several hundred classes; the default codegen cache holds 100 per class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return Spark settings for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local directories on the driver is faster than launching a partition discovery job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # Local files are cheap to open, so pack them into partitions by size rather than file count.
        "spark.sql.files.openCostInBytes": "128k",
        # Favour throughput over short GC pauses for batch jobs.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }


def build_session(
    app_name: str = "marketlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. The library returns the same results in other sessions, but runs more slowly."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs run to completion even if one fails; the first exception in submission order is then raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
