"""Streaming queries that process all available data in a raw table and return the target table."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.raw import RawSource
from marketlens.storage.lake import Lake
from marketlens.streaming.jobs import STREAMS, Stream


def _run_stream(stream: Stream, spark: SparkSession, folder: str) -> DataFrame:
    return stream.catch_up(
        RawSource(spark, folder).table_path(stream.table), Lake.scratch(spark)
    )


def stream_sales_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned sales, retracting a sale when a second dwelling arrives for the same transaction."""
    return _run_stream(STREAMS["sales"], spark, folder)


def stream_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median price and sales count per city and month, updated for late-arriving rows."""
    return _run_stream(STREAMS["price_trend"], spark, folder)


def stream_facilities_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest facility count per commune, year and type, with its source document."""
    return _run_stream(STREAMS["facilities"], spark, folder)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid and late values per department and monthly delivery, with an alert status."""
    return _run_stream(STREAMS["deliveries"], spark, folder)


def stream_landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored version of each object in the raw store."""
    return _run_stream(STREAMS["manifest"], spark, folder)
