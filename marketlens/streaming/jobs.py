"""Registry of streaming jobs, each with its raw source table and update function."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlens.storage.lake import Lake
from marketlens.streaming.facilities import maintain_facilities
from marketlens.streaming.monitors import maintain_manifest, monitor_deliveries
from marketlens.streaming.runner import read_raw_stream
from marketlens.streaming.sales import maintain_price_trend, maintain_sales


@dataclass(frozen=True)
class Stream:
    """A raw table read as a file stream, and the job that consumes it."""

    table: str
    maintain: Callable[[DataFrame, Lake], DataFrame]

    def catch_up(
        self, source_path: str, lake: Lake, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that arrived since the last run and return the updated table."""
        return self.maintain(
            read_raw_stream(lake.spark, self.table, source_path, files_per_batch), lake
        )


STREAMS = {
    "sales": Stream("mutations", maintain_sales),
    "price_trend": Stream("mutations", maintain_price_trend),
    "facilities": Stream("facility_docs", maintain_facilities),
    "deliveries": Stream("mutations", monitor_deliveries),
    "manifest": Stream("landing_requests", maintain_manifest),
}
