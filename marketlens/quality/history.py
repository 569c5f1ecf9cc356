"""Check statuses and run history derived from stored quality reports."""

from pyspark.sql import DataFrame

from marketlens.functions.sql import exprs, literal, aliased_columns, only_if
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordered import OrderedScan, running_max, running_sum
from marketlens.operators.ranking import first_per_key
from marketlens.quality.rules import CRITICAL, WARNING
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import FolderStore, Table

RUN_ORDER = ("checked_at", "report_id")
STATUS_TABLE = Table(
    "quality_status",
    "dataset string, check_no int, report_id bigint, checked_at timestamp, check_name string, severity string, "
    "status string, observed double, threshold double, detail string",
    key=("dataset", "check_no"),
)


def latest_statuses(reports_df: DataFrame) -> DataFrame:
    """Return one row per check in each dataset's latest report, without shuffling the `checks` arrays."""
    run_keys = ["dataset", *RUN_ORDER]
    latest_runs_df = first_per_key(
        reports_df.select(*run_keys),
        ["dataset"],
        [f"{name} DESC" for name in RUN_ORDER],
    )
    latest_reports_df = lookup_join(
        reports_df, materialize(latest_runs_df), run_keys, "left_semi"
    )
    checks_df = latest_reports_df.selectExpr(
        *run_keys, "posexplode(checks) AS (position, result)"
    )
    return checks_df.selectExpr(
        "dataset",
        "position + 1 AS check_no",
        "report_id",
        "checked_at",
        "result.name AS check_name",
        "result.severity",
        "if(result.passed, 'Success', 'Failed') AS status",
        "result.observed",
        "result.threshold",
        "result.detail",
    )


def sync_statuses(reports_df: DataFrame, store: FolderStore) -> int:
    """Replace the stored statuses of every dataset in `reports_df`, leaving other datasets unchanged."""
    statuses_df = latest_statuses(reports_df)
    if store.holds(STATUS_TABLE):
        unchanged_df = store.read(STATUS_TABLE).join(
            reports_df.select("dataset").distinct(), "dataset", "left_anti"
        )
        statuses_df = statuses_df.unionByName(unchanged_df)
    return store.write(STATUS_TABLE, statuses_df)


def _nb_failed(severity: str) -> str:
    has_failed = (
        f"(level, i) -> level = {literal(severity)} AND get(verdicts, i) IS NOT TRUE"
    )
    return f"coalesce(array_size(filter(severities, {has_failed})), 0)"


def verdict_history(reports_df: DataFrame) -> DataFrame:
    """Return each run's status, pass-to-fail regression flag and consecutive failure count for its dataset."""
    run_keys = ("report_id", "dataset", "checked_at")
    results_df = (
        reports_df.select(
            *run_keys,
            *aliased_columns(severities="checks.severity", verdicts="checks.passed"),
        )
        .select(
            *run_keys,
            *aliased_columns(
                critical_failures=_nb_failed(CRITICAL), warnings=_nb_failed(WARNING)
            ),
        )
        .withColumns(exprs(passed="critical_failures = 0"))
    )
    runs_df = (
        OrderedScan.of(results_df, ["dataset"], RUN_ORDER)
        .add(run_no=running_sum("1"))
        .add(last_passed_no=running_max(only_if("passed", "run_no")))
        .rows()
    )
    return runs_df.select(
        *results_df.columns,
        *aliased_columns(
            regressed="run_no - last_passed_no <=> 1",
            failing_streak="int(run_no - coalesce(last_passed_no, 0))",
        ),
    )
