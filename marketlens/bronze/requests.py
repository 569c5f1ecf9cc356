"""Derive the state of the bronze layer from a log of fetch requests.

Each object is written by its first successful request. After that, only a successful forced
reload overwrites it, and every unforced request is skipped.
"""

from pyspark.sql import DataFrame

from marketlens.functions.parsing import blank_to_null
from marketlens.functions.sql import (
    call,
    case,
    exprs,
    literal,
    lookup,
    aliased_columns,
    only_if,
    struct,
)
from marketlens.operators.ordered import OrderedScan, running_max, running_min
from marketlens.sources.schemas import CUBES, SALES_DATASET
from marketlens.storage.stores import Table

HTTP_OK = 200
REQUEST_ORDER = ("requested_at", "request_id")
MISSING_OBJECTS = Table(
    "objects_to_land",
    "source string, vintage int, object_key string, nb_failed bigint",
    key=("object_key",),
)


def source_name(dataset: str) -> str:
    return f"btrim({dataset}, '/')"


def object_key(dataset: str, file_name: str, **partitions: str) -> str:
    """Build the expression for `<dataset>/<name>=<value>/.../<file>`, omitting partitions with a null value."""
    segments = (f"'{name}=' || string({value})" for name, value in partitions.items())
    return call("concat_ws", ["'/'", source_name(dataset), *segments, file_name])


def resolve(requests: DataFrame) -> DataFrame:
    """Resolve each request's object key, and flag whether it succeeded (`answered`) and was `forced`."""
    department = blank_to_null("departement")
    vintage = f"least(year, {lookup('source', {cube.dataset: cube.latest_vintage for cube in CUBES})})"
    file_name = case(
        {
            f"source = {literal(SALES_DATASET)}": f"coalesce({department}, 'full') || '.csv.gz'"
        },
        otherwise=lookup(
            "source",
            {cube.dataset: cube.file_name for cube in CUBES},
            otherwise="source || '.json'",
        ),
    )
    return requests.withColumns(exprs(source=source_name("dataset"))).select(
        *REQUEST_ORDER,
        "size_bytes",
        "sha256",
        "source",
        *aliased_columns(
            vintage=vintage,
            object_key=object_key(
                "source", file_name, year=vintage, departement=department
            ),
            answered=f"http_status <=> {HTTP_OK}",
            forced="force_reload IS TRUE",
        ),
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    """Classify each request as landed, skipped or failed, with the request ID of the version stored after it."""
    sort_key = struct(*REQUEST_ORDER)
    history = OrderedScan.of(
        resolve(requests).drop("sha256"), ["object_key"], REQUEST_ORDER
    ).add(
        first_landing=running_min(only_if("answered", sort_key)),
        last_reload=running_max(only_if("answered AND forced", sort_key)),
    )
    stored_id = "coalesce(last_reload, first_landing).request_id"
    outcome_cases = {
        f"{stored_id} = request_id": "'landed'",
        f"{stored_id} IS NOT NULL AND NOT forced": "'skipped'",
    }
    return history.rows().select(
        "request_id",
        "source",
        "vintage",
        "object_key",
        *aliased_columns(
            outcome=case(outcome_cases, otherwise="'failed'"),
            stored_request_id=stored_id,
        ),
        "requested_at",
        "size_bytes",
    )


def object_totals(request_outcomes: DataFrame) -> DataFrame:
    """Return each object's request counts by outcome and the size of its latest stored version."""
    landed_version = only_if("outcome = 'landed'", struct(*REQUEST_ORDER, "size_bytes"))
    return request_outcomes.groupBy("source", "vintage", "object_key").agg(
        *aliased_columns(
            nb_requested="count(*)",
            **{
                f"nb_{outcome}": f"count_if(outcome = '{outcome}')"
                for outcome in ("landed", "skipped", "failed")
            },
            stored_bytes=f"coalesce(max({landed_version}).size_bytes, 0)",
        )
    )


def find_missing_objects(objects: DataFrame) -> DataFrame:
    """Return the objects that were requested but never landed."""
    return objects.filter("nb_landed = 0").select(*MISSING_OBJECTS.columns)


def summary(objects: DataFrame) -> DataFrame:
    """Aggregate request counts, object counts and stored bytes by source and vintage."""
    return objects.groupBy("source", "vintage").agg(
        *aliased_columns(
            **{
                name: f"sum({name})"
                for name in ("nb_requested", "nb_landed", "nb_skipped", "nb_failed")
            },
            nb_objects="count(*)",
            nb_missing="count_if(nb_landed = 0)",
            stored_bytes="sum(stored_bytes)",
        )
    )


def resolve_stored_objects(requests: DataFrame) -> DataFrame:
    """Return the request that wrote each object's current version, and how many times the object was written.

    Uses three order-independent aggregates, so it also works on a stream of out-of-order requests.
    """
    version = struct(*REQUEST_ORDER, "size_bytes", "sha256", "forced")
    first_landing = f"min({version})"
    last_reload = f"max({only_if('forced', version)})"
    stored_version = f"coalesce({last_reload}, {first_landing})"
    return (
        resolve(requests)
        .filter("answered")
        .groupBy("object_key")
        .agg(
            *aliased_columns(
                **{
                    name: f"{stored_version}.{name}"
                    for name in ("request_id", "size_bytes", "sha256")
                },
                landed_at=f"{stored_version}.requested_at",
                nb_landed=f"count_if(forced) + if({first_landing}.forced, 0, 1)",
                vintage="min(vintage)",
            )
        )
    )
