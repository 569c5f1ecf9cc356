"""Streaming aggregations that monitor the raw store.

Neither uses a watermark, because late rows must not be dropped. Their state is one small row
per department and month, or per stored object, and doesn't grow with the number of input rows.
"""

from pyspark.sql import DataFrame

from marketlens.bronze.requests import resolve_stored_objects
from marketlens.functions.geo import HAS_POSITION
from marketlens.functions.parsing import utc_date
from marketlens.functions.sql import call, exprs, aliased_columns
from marketlens.silver.sales import PARSED_COLUMNS
from marketlens.storage.lake import Lake
from marketlens.storage.stores import Table
from marketlens.streaming.runner import upsert_streaming_aggregate

ALERT_PERCENT = 5
LATE_AFTER_DAYS = 365

DELIVERY_FAULTS = Table(
    "delivery_faults",
    "file_departement string, landing_month date, nb_rows bigint, nb_bad_date bigint, nb_bad_value bigint, "
    "nb_no_position bigint, nb_late bigint, alert boolean, landing_year int",
    key=("file_departement", "landing_month"),
    partition_by=("landing_year",),
)
MANIFEST = Table(
    "landing_manifest",
    "object_key string, request_id bigint, size_bytes bigint, sha256 string, landed_at timestamp, "
    "nb_landed bigint, vintage int",
    key=("object_key",),
    partition_by=("vintage",),
)


def delivery_faults(transactions: DataFrame) -> DataFrame:
    """Count invalid values and late rows per department and landing month, flagging high invalid rates."""
    parse_exprs = {
        name: PARSED_COLUMNS[name]
        for name in ("date_mutation", "valeur_fonciere", "longitude", "latitude")
    }
    fault_count_exprs = {
        "nb_bad_date": "count_if(date_mutation IS NULL)",
        "nb_bad_value": "count_if(valeur_fonciere IS NULL)",
        "nb_no_position": f"count_if(NOT {HAS_POSITION})",
    }
    late_count_expr = (
        f"count_if(datediff(landed_on, date_mutation) > {LATE_AFTER_DAYS})"
    )
    alert_expr = (
        f"{call('greatest', fault_count_exprs)} * 100 > nb_rows * {ALERT_PERCENT}"
    )
    return (
        transactions.select(
            "file_departement",
            *aliased_columns(landed_on=utc_date("ingested_at"), **parse_exprs),
        )
        .groupBy(
            "file_departement",
            *aliased_columns(landing_month="trunc(landed_on, 'month')"),
        )
        .agg(
            *aliased_columns(
                nb_rows="count(*)", **fault_count_exprs, nb_late=late_count_expr
            )
        )
        .withColumns(exprs(alert=alert_expr, landing_year="year(landing_month)"))
    )


def monitor_deliveries(transactions: DataFrame, lake: Lake) -> DataFrame:
    """Update the stored fault counts and alerts from a stream of raw transactions, and return them."""
    return upsert_streaming_aggregate(
        delivery_faults(transactions), lake, DELIVERY_FAULTS
    ).drop("landing_year")


def maintain_manifest(requests: DataFrame, lake: Lake) -> DataFrame:
    """Update the manifest of stored object versions from a stream of requests, and return it."""
    return upsert_streaming_aggregate(
        resolve_stored_objects(requests), lake, MANIFEST
    ).drop("vintage")
