"""Aggregate expressions. All of them support map-side partial aggregation."""

from marketlens.functions.ladders import OrdinalScale
from marketlens.functions.rounding import as_decimal, rounded_ratio
from marketlens.functions.sql import call, literal, only_if, struct


def sum_where(value: str, condition: str) -> str:
    """Sum `value` over the rows matching `condition`, returning 0 if there are no values to sum."""
    return f"coalesce(sum({only_if(condition, value)}), 0)"


def weighted_mean(value: str, weight: str, digits: int) -> str:
    """Return the weighted mean with exact rounding. Rows with a null value still count towards the total weight."""
    return rounded_ratio(
        f"sum({as_decimal(value)} * {weight})", f"sum({weight})", digits
    )


def weighted_mean_ignore_nulls(value: str, weight: str) -> str:
    """Return the unrounded weighted mean of rows with a non-null value and positive weight, or 0 if there are none."""
    valid_weight = only_if(f"{value} IS NOT NULL AND {weight} > 0", weight)
    return f"coalesce(double(sum({as_decimal(value)} * {valid_weight})) / sum({valid_weight}), 0)"


def weighted_mode(
    label: str, scale: OrdinalScale, weight: str, precedence: str = "0"
) -> str:
    """Return the label in `scale` with the highest total weight, or null if no row has one.

    Ties are broken by the lowest row `precedence`, then by the label that sorts first.
    The labels are known in advance, so no extra group-by is needed.
    """
    candidates = []
    for label_literal in map(literal, scale.labels):
        total_weight = f"sum({only_if(f'{label} = {label_literal}', weight)})"
        min_precedence = f"min({only_if(f'{label} = {label_literal}', precedence)})"
        candidates.append(
            only_if(
                f"{total_weight} IS NOT NULL",
                struct(
                    deficit=f"-{total_weight}",
                    earliest=min_precedence,
                    label=label_literal,
                ),
            )
        )
    return f"{call('least', candidates)}.label"
