"""Commands that write to the lake. Each prints its results as JSON Lines."""

import json
from argparse import Namespace
from dataclasses import asdict, replace
from datetime import UTC, datetime

from marketlens import catalog
from marketlens.bronze.manifests import INTACT
from marketlens.cli.commands import CommandRegistry, argument, assignment, instant
from marketlens.cli.output import print_rows
from marketlens.plans import (
    backfill,
    cleaning,
    landing,
    market_merge,
    publishing,
    refresh,
)
from marketlens.plans.scope import Scope
from marketlens.plans.tables import Tables
from marketlens.quality import history, retention
from marketlens.quality.gate import read_target_table, run_gate
from marketlens.quality.packs import load_pack
from marketlens.sources.raw import RawSource
from marketlens.storage.compaction import compact
from marketlens.storage.lake import Lake
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import ROWS_PER_FILE
from marketlens.streaming.jobs import STREAMS

COMMANDS = CommandRegistry()

YEAR = argument(
    "--year",
    type=int,
    help="only this year; a cube's latest vintage stands in for later ones",
)
DEPARTMENTS = argument(
    "--departments",
    nargs="+",
    default=(),
    metavar="CODE",
    help="only these departments",
)
SERVED_TABLES = argument(
    "tables", nargs="+", choices=[table.name for table in catalog.GOLD_TABLES]
)


def _scope_from_args(args: Namespace) -> Scope:
    return Scope(args.year, tuple(args.departments))


def _print_report(report: dict) -> None:
    print(json.dumps(report, ensure_ascii=False))


@COMMANDS.add(
    "land",
    argument(
        "datasets",
        nargs="*",
        choices=landing.DATASETS,
        help="default: all that the source has",
    ),
    YEAR,
    DEPARTMENTS,
    argument(
        "--overwrite",
        action="store_true",
        help="also replace the folders that are already landed",
    ),
)
def land(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Ingest raw datasets into the lake as CSV or JSON, with manifests."""
    for dataset in args.datasets or landing.available_datasets(raw):
        _print_report(
            asdict(
                landing.land(dataset, raw, lake, _scope_from_args(args), args.overwrite)
            )
        )


@COMMANDS.add(
    "verify",
    argument("datasets", nargs="*", choices=landing.DATASETS, help="default: all"),
    argument(
        "--repair",
        action="store_true",
        help="land the damaged folders again from the tables in --raw",
    ),
)
def verify(args: Namespace, raw: RawSource, lake: Lake) -> int:
    """List the bronze files that do not match their manifest. Exits with 1 if any mismatches remain."""
    datasets = args.datasets or list(landing.DATASETS)
    findings = landing.audit(lake, datasets)
    mismatch_count = print_rows(lake.audit.read(landing.FAULTY_FILES))
    if mismatch_count and args.repair:
        repaired_count = sum(
            report.landed for report in landing.repair(findings, raw, lake)
        )
        return int(repaired_count < findings.filter(findings.finding != INTACT).count())
    return int(mismatch_count > 0)


@COMMANDS.add("requests")
def requests(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Summarise the fetch request log and store the list of objects not yet ingested."""
    print_rows(landing.reconcile_requests(raw, lake))


@COMMANDS.add(
    "clean",
    argument(
        "tables", nargs="+", choices=[table.name for table in catalog.SILVER_TABLES]
    ),
    YEAR,
    DEPARTMENTS,
)
def clean(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Write silver tables, overwriting only the partitions produced."""
    for name in args.tables:
        _print_report(
            asdict(
                cleaning.clean(
                    catalog.TABLES_BY_NAME[name], raw, lake, _scope_from_args(args)
                )
            )
        )


@COMMANDS.add("quarantine")
def quarantine(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Quarantine the transaction rows dropped by cleaning, and count them by source file and reason."""
    print_rows(cleaning.quarantine_removed_rows(raw, lake))


@COMMANDS.add(
    "backfill",
    argument("years", nargs="*", type=int, help="source years (default: all)"),
)
def fill_history(args: Namespace, raw: RawSource, lake: Lake) -> int:
    """Backfill the sales table, cleaning each source year independently and only once. Exits with 1 if a year fails."""
    transactions = raw.transactions()
    report = backfill.backfill(
        transactions, lake, args.years or backfill.source_years(transactions)
    )
    _print_report(asdict(report))
    return int(bool(report.failed))


@COMMANDS.add("rerun", argument("year", type=int), DEPARTMENTS)
def rerun(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Reprocess one year of sales from that year's source files, and list the overwritten partitions."""
    print_rows(
        cleaning.rerun_sales_year(raw, lake, args.year, args.departments).filter(
            "replaced"
        )
    )


@COMMANDS.add(
    "compact",
    argument(
        "table",
        choices=[table.name for table in catalog.SILVER_TABLES if table.partition_by],
    ),
    argument("--rows-per-file", type=int, default=ROWS_PER_FILE),
)
def compact_table(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Compact the small files of a silver table, and list the compacted partitions."""
    print_rows(
        compact(
            lake.silver, catalog.TABLES_BY_NAME[args.table], args.rows_per_file
        ).filter("compacted")
    )


@COMMANDS.add("publish", SERVED_TABLES)
def publish(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Rebuild serving tables from the silver tables with a full overwrite."""
    tables = Tables(raw, lake)
    for name in args.tables:
        _print_report(
            {
                "table": name,
                "written": publishing.publish(
                    catalog.TABLES_BY_NAME[name], tables, lake
                ),
            }
        )


@COMMANDS.add(
    "load",
    argument(
        "tables",
        nargs="*",
        choices=[table.name for table in catalog.GOLD_TABLES],
        help="default: all",
    ),
    argument("--target", required=True, help="another folder, or a JDBC URL"),
    argument(
        "--names",
        nargs="+",
        type=assignment,
        default=(),
        metavar="TABLE=NAME",
        help="other names in the target",
    ),
)
def load(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Copy serving tables using an application's table names and narrower types, quarantining rows that don't fit."""
    selected_tables = [
        catalog.TABLES_BY_NAME[name] for name in args.tables
    ] or catalog.GOLD_TABLES
    target_names = {
        catalog.TABLES_BY_NAME[table].name: name for table, name in args.names
    }
    print_rows(
        publishing.load_for_application(
            Tables(raw, lake),
            lake.store_at(args.target),
            lake,
            selected_tables,
            target_names,
        )
    )


@COMMANDS.add(
    "gate",
    argument(
        "pack", help="the name of a standard rule pack, or a TOML, JSON or YAML file"
    ),
)
def gate(args: Namespace, raw: RawSource, lake: Lake) -> int:
    """Run data quality checks on a stored table and save the report. Exits with 1 on a critical failure."""
    rule_pack = load_pack(args.pack)
    report = run_gate(rule_pack, read_target_table(rule_pack, raw, lake), lake)
    _print_report(report.as_document())
    return int(not report.passed)


@COMMANDS.add("sync-status")
def sync_status(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Store the check results from each dataset's latest quality report as status rows."""
    _print_report(
        {"statuses": history.sync_statuses(raw.quality_reports(), lake.audit)}
    )


@COMMANDS.add(
    "refresh",
    argument("job", choices=list(refresh.REFRESH_JOBS)),
    YEAR,
    DEPARTMENTS,
    argument(
        "--start-over",
        action="store_true",
        help="don't resume, for instance because the inputs have changed",
    ),
)
def run_refresh(args: Namespace, raw: RawSource, lake: Lake) -> int:
    """Clean, publish and validate one domain, resuming an unfinished run. Exits with 1 on a critical failure."""
    statuses = refresh.refresh(
        refresh.REFRESH_JOBS[args.job],
        raw,
        lake,
        _scope_from_args(args),
        args.start_over,
    )
    for status in statuses:
        _print_report(asdict(status))
    return int(any(status.critical_failures for status in statuses))


@COMMANDS.add(
    "merge",
    argument(
        "--since", type=instant, required=True, help="first delivery time to take in"
    ),
)
def merge(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Merge newly delivered transactions into the sales and market tables, and count the changed city-year rows."""
    transactions = raw.transactions()
    latest_stats = materialize(Tables(raw, lake).latest_figures())
    market_merge.start(transactions, latest_stats, lake, until=args.since)
    changes = market_merge.merge_deliveries(
        transactions, latest_stats, lake, args.since
    )
    print_rows(changes.groupBy("change").count())


@COMMANDS.add(
    "stream",
    argument("job", choices=list(STREAMS)),
    argument(
        "--arrivals", help="folder that receives Parquet files (default: the raw table)"
    ),
    argument("--files-per-batch", type=int),
)
def stream(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Ingest the files that arrived since the last run, and stop once caught up."""
    job = STREAMS[args.job]
    output_df = job.catch_up(
        args.arrivals or raw.table_path(job.table), lake, args.files_per_batch
    )
    _print_report({"stream": args.job, "stored": output_df.count()})


@COMMANDS.add(
    "sweep",
    argument("--target", required=True, help="new folder for the rows that are kept"),
    argument("--as-of", type=instant, help="default: now"),
    argument(
        "--keep",
        nargs="+",
        type=assignment,
        default=(),
        metavar="TABLE=RULE",
        help="90d, indefinite or current",
    ),
)
def sweep(args: Namespace, raw: RawSource, lake: Lake) -> None:
    """Apply the retention policy and copy the retained rows to a new folder. The inputs are not modified."""
    default_policy = retention.STANDARD_POLICY
    policy = default_policy | {
        table: replace(default_policy[table], keep=rule) for table, rule in args.keep
    }
    print_rows(
        retention.sweep(
            raw.expiring(), policy, args.as_of or datetime.now(UTC), args.target
        )
    )
