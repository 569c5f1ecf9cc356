"""Declarative data quality rules, evaluated together in a single pass over a table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame

from marketlens.functions.rounding import rounded_ratio
from marketlens.functions.sql import (
    Constant,
    call,
    exprs,
    identifier,
    literal,
    aliased_columns,
    is_in,
    struct,
)

CRITICAL, WARNING = "critical", "warning"
VOLUME = "volume"
# Accepted aliases for the threshold in a rule config.
THRESHOLD_KEYS = (
    "threshold",
    "min_rows",
    "max_null_pct",
    "max_violation_pct",
    "max_dup_pct",
)
RESULT_COLUMNS = (
    "rule_name",
    "rule_type",
    "severity",
    "violations",
    "observed",
    "threshold",
    "passed",
)


@dataclass(frozen=True)
class Rule:
    """A quality check. `threshold` is the minimum row count for `volume`, else the maximum percent of violating rows.

    - `completeness`: the highest null count among `columns`
    - `uniqueness`: duplicate rows by `columns`, treating nulls as equal
    - `range`: `column` outside `min` to `max`, inclusive; either bound is optional
    - `set`: `column` not in `allowed`
    - `regex`: `column` not fully matching `pattern`

    For the last three a null is a violation unless `ignore_nulls` is set.
    """

    name: str
    type: str
    severity: str = CRITICAL
    threshold: float = 0
    columns: Sequence[str] = ()
    column: str = ""
    min: Constant | None = None
    max: Constant | None = None
    allowed: Sequence[Constant] = ()
    pattern: str = ""
    ignore_nulls: bool = False
    description: str = ""

    def __post_init__(self) -> None:
        if self.severity not in (CRITICAL, WARNING):
            raise ValueError(
                f"rule {self.name}: the severity is '{CRITICAL}' or '{WARNING}', got {self.severity!r}"
            )
        required_field = (
            "columns" if self.type in ("completeness", "uniqueness") else "column"
        )
        if self.type in _CHECKS_BY_RULE_TYPE and not getattr(self, required_field):
            raise ValueError(
                f"rule {self.name}: a {self.type} rule needs its {required_field}"
            )

    @classmethod
    def declared(cls, config: Mapping[str, Any]) -> Self:
        """Build a rule from a rule pack entry. Unknown types are accepted here and fail at evaluation."""
        rule_type = config["type"]
        severity = config.get(
            "severity", WARNING if rule_type == "uniqueness" else CRITICAL
        )
        if rule_type != VOLUME and rule_type not in _CHECKS_BY_RULE_TYPE:
            return cls(config["name"], rule_type, severity)
        threshold = next(
            (config[key] for key in THRESHOLD_KEYS if key in config),
            1 if rule_type == VOLUME else 0,
        )
        kwargs = {
            key: value for key, value in config.items() if key not in THRESHOLD_KEYS
        }
        return cls(**{**kwargs, "severity": severity, "threshold": threshold})


type Finding = tuple[str, str]


def _check_completeness(rule: Rule) -> Finding:
    non_null_counts = (
        struct(
            filled=f"count({identifier(name)})", place=str(index), name=literal(name)
        )
        for index, name in enumerate(rule.columns)
    )
    least_complete = f"array_min({call('array', non_null_counts)})"
    return f"count(*) - {least_complete}.filled", f"'without ' || {least_complete}.name"


def _check_uniqueness(rule: Rule) -> Finding:
    duplicate_count = (
        f"count(*) - count(DISTINCT {struct(*map(identifier, rule.columns))})"
    )
    return duplicate_count, literal(f"repeating {', '.join(rule.columns)}")


def _check_predicate(rule: Rule, predicate: str, requirement: str) -> Finding:
    is_violation = (
        f"nvl2({identifier(rule.column)}, NOT ({predicate}), {not rule.ignore_nulls})"
    )
    return f"count_if({is_violation})", literal(f"with {rule.column} not {requirement}")


def _check_range(rule: Rule) -> Finding:
    bounds = {
        op: bound
        for op, bound in ((">=", rule.min), ("<=", rule.max))
        if bound is not None
    }
    predicate = " AND ".join(
        f"{identifier(rule.column)} {op} {literal(bound)}"
        for op, bound in bounds.items()
    )
    requirement = " and ".join(f"{op} {bound}" for op, bound in bounds.items())
    return _check_predicate(rule, predicate or "true", requirement or "filled")


def _check_allowed_values(rule: Rule) -> Finding:
    return _check_predicate(
        rule,
        is_in(identifier(rule.column), rule.allowed),
        f"among {list(rule.allowed)}",
    )


def _check_regex(rule: Rule) -> Finding:
    anchored_pattern = literal(rf"\A(?:{rule.pattern})\z")
    return _check_predicate(
        rule,
        f"{identifier(rule.column)} RLIKE {anchored_pattern}",
        f"matching {rule.pattern}",
    )


# Each check returns two SQL expressions: the violation count and a description of the violations.
_CHECKS_BY_RULE_TYPE: dict[str, Callable[[Rule], Finding]] = {
    "completeness": _check_completeness,
    "uniqueness": _check_uniqueness,
    "range": _check_range,
    "set": _check_allowed_values,
    "regex": _check_regex,
}


def _rule_metrics_expr(rule: Rule) -> str:
    violations = "bigint(NULL)"
    threshold = rule.threshold
    if rule.type == VOLUME:
        detail = "string(count(*)) || ' rows'"
    elif rule.type in _CHECKS_BY_RULE_TYPE:
        violations, description = _CHECKS_BY_RULE_TYPE[rule.type](rule)
        detail = f"string({violations}) || ' rows ' || {description}"
    else:
        threshold = 0
        detail = literal(f"no rule type is called {rule.type!r}")
    return struct(
        rule_name=literal(rule.name),
        rule_type=literal(rule.type),
        severity=literal(rule.severity),
        violations=violations,
        threshold=literal(float(threshold)),
        detail=detail,
    )


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one result row per rule, with a human-readable `detail` and the table's `total_rows`."""
    if not rules:
        raise ValueError("there is no rule to evaluate")
    is_volume = f"rule_type = {literal(VOLUME)}"
    violation_pct = f"coalesce({rounded_ratio('violations * 100', 'total_rows', 4)}, 0)"
    has_passed = f"if({is_volume}, observed >= threshold, violations IS NOT NULL AND observed <= threshold)"
    return (
        df.agg(
            *aliased_columns(
                total_rows="count(*)",
                rules=call("array", map(_rule_metrics_expr, rules)),
            )
        )
        .selectExpr("total_rows", "inline(rules)")
        .withColumns(exprs(observed=f"if({is_volume}, total_rows, {violation_pct})"))
        .withColumns(exprs(passed=has_passed))
        .select(*RESULT_COLUMNS, "detail", "total_rows")
    )
