import json
from datetime import date
from pathlib import Path

import pytest

from marketlens import catalog
from marketlens.gold import constraints
from marketlens.quality import history
from marketlens.quality.gate import read_target_table, run_gate
from marketlens.quality.packs import load_pack
from marketlens.quality.retention import Retention, sweep
from marketlens.quality.rules import Rule, evaluate_rules
from marketlens.sources.raw import RawSource
from tests.support.comparison import sorted_rows
from tests.support.rows import at, frame, make_raw_df

DDL = "code string, `net price` double, day date"
ROWS = [
    ("01", 5.0, date(2024, 1, 1)),
    ("01x", 50.0, None),
    (None, None, None),
    (None, 500.0, date(2019, 1, 1)),
]


@pytest.mark.parametrize(
    ("declaration", "violations", "passed"),
    [
        ({"type": "volume"}, None, True),
        ({"type": "volume", "min_rows": 5}, None, False),
        (
            {
                "type": "completeness",
                "columns": ["net price", "code"],
                "max_null_pct": 50,
            },
            2,
            True,
        ),
        ({"type": "range", "column": "net price", "min": 5, "max": 50}, 2, False),
        (
            {
                "type": "range",
                "column": "net price",
                "min": 5,
                "max": None,
                "ignore_nulls": True,
            },
            0,
            True,
        ),
        (
            {
                "type": "range",
                "column": "day",
                "min": date(2020, 1, 1),
                "ignore_nulls": True,
            },
            1,
            False,
        ),
        (
            {
                "type": "set",
                "column": "code",
                "allowed": ["01", "l'autre"],
                "ignore_nulls": True,
            },
            1,
            False,
        ),
        ({"type": "set", "column": "code", "allowed": []}, 4, False),
        (
            {
                "type": "regex",
                "column": "code",
                "pattern": r"x|\d{2}",
                "max_violation_pct": 75,
            },
            3,
            True,
        ),
        ({"type": "uniqueness", "columns": ["code"]}, 1, False),
        ({"type": "uniqueness", "columns": ["code", "day"]}, 0, True),
        ({"type": "freshness", "max_age": "1d"}, None, False),
    ],
)
def test_rule_evaluation(spark, declaration, violations, passed):
    result = evaluate_rules(
        frame(spark, DDL, ROWS), [Rule.declared({"name": "rule", **declaration})]
    ).first()
    assert (result.violations, result.passed, result.total_rows) == (
        violations,
        passed,
        4,
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"type": "volume", "severity": "Critical"},
        {"type": "completeness", "column": "code"},
        {"type": "range"},
    ],
)
def test_rejects_invalid_rule_config(mistake):
    with pytest.raises(ValueError, match="rule typo"):
        Rule.declared({"name": "typo", **mistake})


def test_completeness_reports_first_column_with_most_nulls(spark):
    rule = Rule("filled", "completeness", columns=["net price", "day", "code"])
    assert (
        evaluate_rules(frame(spark, DDL, ROWS), [rule]).first().detail
        == "2 rows without day"
    )


def test_loads_source_and_rules_from_yaml_pack(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "pack.yaml"
    path.write_text(
        "dataset: cities\nsource: {type: jdbc, table: serving.cities}\nrules: [{name: any, type: volume}]"
    )
    pack = load_pack(str(path))
    assert (pack.dataset, pack.table, pack.in_database) == (
        "cities",
        "serving.cities",
        True,
    )
    assert pack.rules == (Rule("any", "volume", threshold=1),)


def test_quality_gate_appends_reports_to_history(spark, lake, tmp_path):
    rules = [
        {"name": "enough", "type": "volume", "min_rows": 4},
        {"name": "key", "type": "uniqueness", "columns": ["day"]},
    ]
    path = tmp_path / "pack.json"
    path.write_text(
        json.dumps(
            {"dataset": "prices", "source": {"location": str(tmp_path)}, "rules": rules}
        )
    )
    pack = load_pack(str(path))
    raw = RawSource(spark, lake.root)
    for rows in (ROWS, ROWS[:1]):
        frame(spark, DDL, rows).write.mode("overwrite").parquet(
            str(tmp_path / "prices")
        )
        run_gate(pack, read_target_table(pack, raw, lake), lake)

    report = json.loads(min(Path(lake.reports, "prices").glob("*.json")).read_text())
    assert (
        report["total_rows"],
        report["passed"],
        report["warnings"],
        len(report["checks"]),
    ) == (4, True, 1, 2)
    history_df = history.verdict_history(raw.quality_reports())
    assert [row[-3:] for row in sorted_rows(history_df)] == [
        (True, False, 0),
        (False, True, 1),
    ]


def test_sync_replaces_statuses_only_for_reported_datasets(spark, lake):
    def sync_reports(**checks_by_dataset: list[str]) -> None:
        reports = [
            (
                report_id,
                dataset,
                at("2025-01-01"),
                1,
                [{"name": name} for name in check_names],
            )
            for report_id, (dataset, check_names) in enumerate(
                checks_by_dataset.items()
            )
        ]
        history.sync_statuses(
            make_raw_df(spark, "quality_reports", reports), lake.audit
        )

    sync_reports(kept=["a"], changed=["b", "c"], emptied=["d"])
    sync_reports(changed=["e"], emptied=[])
    statuses_df = lake.audit.read(history.STATUS_TABLE).select(
        "dataset", "check_name", "status"
    )
    assert sorted_rows(statuses_df) == [
        ("changed", "e", "Failed"),
        ("kept", "a", "Failed"),
    ]


def test_retention_policies(spark, tmp_path):
    rows = [
        (2021, at("2025-01-20T23:59:59")),
        (2021, at("2025-01-21")),
        (2023, at("2030-01-01")),
    ]
    df = frame(spark, "year int, seen timestamp", rows)
    policies = {
        period: Retention(period, "seen") for period in ("10d", "current", "indefinite")
    }
    summary_df = sweep(
        dict.fromkeys(policies, df), policies, at("2025-01-31"), str(tmp_path)
    )
    assert [row[:4] for row in sorted_rows(summary_df)] == [
        ("10d", 10, 2, 1),
        ("current", None, 1, 2),
        ("indefinite", None, 3, 0),
    ]
    assert [
        spark.read.parquet(f"{tmp_path}/{name}.parquet").count() for name in policies
    ] == [2, 1, 3]


def test_rejects_unsupported_retention_period():
    with pytest.raises(ValueError):
        Retention("2y", "seen")


def test_rows_are_either_loaded_or_quarantined(spark, lake):
    table_constraints = constraints.CONSTRAINTS[catalog.PRICE_TREND.name]
    rows = [
        ("01053", 2024, 1, 1234.56, 3),
        ("010530", 2024, 13, 1e8, 1),
        ("01053", None, 2, None, 1),
    ]
    report = constraints.load(
        frame(spark, catalog.PRICE_TREND.ddl, rows),
        table_constraints,
        lake.gold,
        lake.audit,
    )
    assert (report.loaded, report.rejected) == (1, 2)
    stored_types = dict(lake.gold.read_undeclared("market.city_price_trend").dtypes)
    assert (stored_types["month"], stored_types["prix_m2_median"]) == (
        "smallint",
        "decimal(10,2)",
    )
    assert sorted_rows(
        constraints.explode_violations(table_constraints, lake.audit).select(
            "column_name", "reason"
        )
    ) == [
        ("code_commune", "too_long"),
        ("month", "out_of_range"),
        ("prix_m2_median", "overflow"),
        ("year", "null"),
    ]

    with pytest.raises(constraints.DuplicateKeyError):
        constraints.load(
            frame(spark, catalog.PRICE_TREND.ddl, rows[:1] * 2),
            table_constraints,
            lake.gold,
            lake.audit,
        )
    assert lake.gold.read(table_constraints.loaded).count() == 1
