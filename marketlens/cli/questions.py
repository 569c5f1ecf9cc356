"""Commands that read from the lake: listings, details, rankings, exports, models and predefined queries."""

from argparse import Namespace

from marketlens import catalog, queries
from marketlens.analytics import scoring, segments, valuation
from marketlens.cli.commands import CommandRegistry, argument, page_number, page_size
from marketlens.cli.output import print_rows
from marketlens.functions.ladders import EQUIPMENT, RAIL
from marketlens.operators.paging import Page
from marketlens.plans.tables import Tables
from marketlens.serving import exports, listings, national
from marketlens.sources.raw import RawSource
from marketlens.storage.lake import Lake
from marketlens.storage.scratch import materialize

COMMANDS = CommandRegistry()
MAX_PRINTED_ROWS = 100_000

PAGINATION_ARGS = argument("--page", type=page_number, default=1), argument(
    "--size", type=page_size, default=50
)
DEPARTMENT = argument("--department", metavar="CODE")
CITY = argument("--city", metavar="CODE")
TARGET = argument("--target", required=True, help="folder to write to")


def _sort_arguments(default_direction: str) -> tuple:
    return argument("--sort", metavar="COLUMN"), argument(
        "--direction", choices=["asc", "desc"], default=default_direction
    )


@COMMANDS.add(
    "cities",
    DEPARTMENT,
    argument("--name", help="part of the name"),
    *_sort_arguments("desc"),
    *PAGINATION_ARGS,
)
def cities(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Print a page of cities with their market metrics, rail access, amenities and age structure."""
    df = Tables(raw, lake).city_profiles()
    page = Page(args.page, args.size)
    print_rows(
        listings.list_cities(
            df, args.department, args.name, args.sort, args.direction, page
        ).sort("row_no")
    )


@COMMANDS.add("districts", DEPARTMENT, CITY, *_sort_arguments("asc"), *PAGINATION_ARGS)
def districts(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Print a page of municipal districts."""
    df = Tables(raw, lake).districts()
    page = Page(args.page, args.size)
    page_df = listings.list_districts(
        df, args.department, args.city, args.sort, args.direction, page
    )
    print_rows(page_df.sort("row_no"))


@COMMANDS.add("stations", DEPARTMENT, CITY, *PAGINATION_ARGS)
def stations(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Print a page of stations, busiest first."""
    df = Tables(raw, lake)[catalog.CITY_STATIONS]
    print_rows(
        listings.list_stations(
            df, args.department, args.city, Page(args.page, args.size)
        ).sort("row_no")
    )


@COMMANDS.add(
    "prices", CITY, argument("--type", help="Maison or Appartement"), *PAGINATION_ARGS
)
def prices(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Print a page of prices by city and dwelling type."""
    df = Tables(raw, lake)[catalog.PRICE_BY_TYPE]
    print_rows(
        listings.list_prices(df, args.city, args.type, Page(args.page, args.size)).sort(
            "row_no"
        )
    )


@COMMANDS.add(
    "detail",
    argument(
        "code", help=f"a city, a district, or {national.COUNTRY_CODE} for the country"
    ),
)
def detail(args: Namespace, raw: RawSource, lake: Lake) -> int:
    """Print the detail document for a location. Exits with 1 if the location is not found."""
    return int(print_rows(Tables(raw, lake).detail(args.code)) == 0)


@COMMANDS.add(
    "rank",
    argument("--budget", type=float, help="euros"),
    argument("--surface", type=float, help="wanted square metres"),
    argument(
        "--weights",
        type=int,
        nargs=4,
        default=scoring.DEFAULT_WEIGHTS,
        metavar=scoring.Weights._fields,
    ),
    argument("--min-rail", choices=RAIL.labels),
    argument("--min-equipment", choices=EQUIPMENT.labels),
    argument("--max-station-km", type=float),
    argument("--top", type=int, default=12),
)
def rank(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Print the top-ranked cities that meet a buyer's criteria."""
    criteria = args.min_rail, args.min_equipment, args.max_station_km
    buyer = scoring.Buyer(
        args.budget, args.surface, scoring.Weights(*args.weights), *criteria
    )
    ranked_df = scoring.rank_cities(Tables(raw, lake).city_profiles(), buyer)
    print_rows(ranked_df.filter("passes").sort("match_rank").limit(args.top))


@COMMANDS.add(
    "export",
    argument("feed", choices=["profiles", "details", "districts"]),
    TARGET,
    *_sort_arguments("asc"),
)
def export(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Export all city profiles or details as JSON, or the districts as a spreadsheet in the given sort order."""
    tables = Tables(raw, lake)
    if args.feed == "districts":
        ranked_df = exports.rank_districts(
            tables.districts(), args.sort or "affordability_rank", args.direction
        )
        exports.write_spreadsheet(ranked_df, "row_no", args.target)
    else:
        df = (
            tables.city_profiles() if args.feed == "profiles" else tables.city_details()
        )
        exports.write_json_feed(df, args.target)


@COMMANDS.add("train", argument("model", choices=["segments", "prices"]), TARGET)
def train(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Fit a model and save it in a new folder, with its results under `results`."""
    tables = Tables(raw, lake)
    if args.model == "segments":
        results = segments.segment_cities(tables.city_profiles(), args.target)
    else:
        results = valuation.predict_latest_year(
            tables.sales(valuation.SALE_COLUMNS), args.target
        )
    results.write.parquet(f"{args.target}/results")


@COMMANDS.add(
    "query",
    argument(
        "name",
        choices=sorted(queries.get_queries_by_name()),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
    argument(
        "--target",
        help="new Parquet folder for the result (default: print it, if it is small)",
    ),
)
def query(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Run a predefined query."""
    result = queries.get_queries_by_name()[args.name](lake.spark, raw.folder)
    if args.target:
        result.write.parquet(args.target)
        return
    result = materialize(result)
    if (row_count := result.count()) > MAX_PRINTED_ROWS:
        raise SystemExit(
            f"{args.name} has {row_count} rows, too many to print: name a --target"
        )
    print_rows(result)
