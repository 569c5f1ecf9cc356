"""Helpers for building Spark SQL expressions and passing them to the DataFrame API."""

import math
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

type Constant = str | int | float | date

# Escape the brace because Spark applies `${name}` variable substitution even inside string literals.
ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select`, `groupBy` and `agg`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def exprs(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for `withColumns`."""
    return {name: expr(expression) for name, expression in expressions.items()}


def literal(value: Constant) -> str:
    """Format a SQL literal. Strings and dates are quoted, and floats are typed as double rather than decimal."""
    if isinstance(value, str | date):
        return f"'{str(value).translate(ESCAPES)}'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def identifier(name: str) -> str:
    """Quote a user-supplied column name so it can safely contain any character."""
    return f"`{name.replace('`', '``')}`"


def call(function: str, arguments: Iterable[str]) -> str:
    return f"{function}({', '.join(arguments)})"


def struct(*columns: str, **fields: str) -> str:
    return call(
        "struct",
        [*columns, *(f"{expression} AS {name}" for name, expression in fields.items())],
    )


def is_in(expression: str, values: Iterable[Constant]) -> str:
    """Build an IN predicate over literal values, or `false` if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def only_if(condition: str, result: str) -> str:
    """Build an expression that evaluates to `result` when the condition is true and to null otherwise."""
    return f"if({condition}, {result}, NULL)"


def case(results_by_condition: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the result of the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}"
        for condition, result in results_by_condition.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def lookup(label: str, mapping: Mapping[str, Constant], otherwise: str = "NULL") -> str:
    """Build a CASE expression that maps a label to a literal value."""
    return case(
        {f"{label} = {literal(key)}": literal(value) for key, value in mapping.items()},
        otherwise,
    )
