"""Quality gates: validate a stored table against its rule pack and persist the report."""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens import catalog
from marketlens.operators.frames import literal_rows
from marketlens.quality.packs import RulePack
from marketlens.quality.rules import CRITICAL, RESULT_COLUMNS, WARNING, evaluate_rules
from marketlens.sources.raw import RawSource
from marketlens.sources.schemas import CHECK_DDL
from marketlens.storage import files
from marketlens.storage.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The result of evaluating one rule."""

    name: str
    type: str
    severity: str
    violations: int | None
    observed: float
    threshold: float
    passed: bool
    detail: str


@dataclass(frozen=True)
class GateReport:
    """The report of one quality gate run. The gate passes unless a critical rule fails; warnings are only counted."""

    dataset: str
    checked_at: datetime
    total_rows: int
    checks: tuple[CheckResult, ...]

    @property
    def critical_failures(self) -> int:
        return sum(
            not check.passed for check in self.checks if check.severity == CRITICAL
        )

    @property
    def warnings(self) -> int:
        return sum(
            not check.passed for check in self.checks if check.severity == WARNING
        )

    @property
    def passed(self) -> bool:
        return self.critical_failures == 0

    def as_document(self) -> dict:
        return {
            **asdict(self),
            "report_id": int(self.checked_at.timestamp() * 1_000_000),
            "checked_at": self.checked_at.isoformat(),
            "passed": self.passed,
            "critical_failures": self.critical_failures,
            "warnings": self.warnings,
        }

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per rule, with the overall gate status in `gate_passed`."""
        checks_df = literal_rows(
            spark,
            [asdict(check) for check in self.checks],
            f"{CHECK_DDL}, violations bigint",
        )
        results_df = checks_df.withColumnsRenamed(
            {"name": "rule_name", "type": "rule_type"}
        )
        return results_df.select(*RESULT_COLUMNS, lit(self.passed).alias("gate_passed"))


def read_target_table(pack: RulePack, raw: RawSource, lake: Lake) -> DataFrame:
    """Read the stored table that a rule pack validates."""
    table = catalog.TABLES_BY_NAME.get(pack.table)
    if pack.location:
        store = lake.store_at(pack.location)
    elif pack.in_database or (table and table.served):
        store = lake.gold
    elif pack.table == "mutations":
        return raw.transactions()
    else:
        store = lake.silver
    return store.read(table) if table else store.read_undeclared(pack.table)


def run_gate(pack: RulePack, df: DataFrame, lake: Lake) -> GateReport:
    """Evaluate a rule pack on `df` and append the report to the lake's history, even if the gate fails."""
    results = evaluate_rules(df, pack.rules).collect()
    checks = tuple(
        CheckResult(*(result[name] for name in (*RESULT_COLUMNS, "detail")))
        for result in results
    )
    report = GateReport(pack.dataset, datetime.now(UTC), results[0].total_rows, checks)
    path = f"{lake.reports}/{pack.dataset}/{report.checked_at:%Y%m%dT%H%M%S%f}.json"
    files.write_json(lake.spark, path, report.as_document())
    for check in checks:
        log.info(
            "%s %s (%s): %s",
            "passed" if check.passed else "FAILED",
            check.name,
            check.severity,
            check.detail,
        )
    return report
