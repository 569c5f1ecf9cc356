"""Rounding with exact tie handling, so published metrics don't depend on row order or platform."""

from marketlens.functions.sql import literal, only_if

# Offset added before flooring. The epsilon covers floating-point results that fall just below a tie.
HALF_UP_OFFSET = 0.5 + 1e-9


def as_decimal(number: str) -> str:
    """Cast a published metric, which has at most two decimal places, to its exact decimal value."""
    return f"try_cast({number} AS decimal(20, 2))"


def to_hundredths(number: str) -> str:
    """Convert a value with at most two decimal places to an integer number of hundredths."""
    return f"bigint(rint(({number}) * 100))"


def try_round_to_integer(number: str) -> str:
    """Round half away from zero, returning null if the number is not finite or overflows a bigint."""
    truncated = f"try_cast({number} AS bigint)"
    return f"({truncated} + bigint(({number} - {truncated}) * 2))"


def round_half_up(number: str) -> str:
    """Round half up, with a tolerance for floating-point error."""
    return f"floor({number} + {literal(HALF_UP_OFFSET)})"


def rounded_ratio(numerator: str, denominator: str, digits: int = 0) -> str:
    """Divide two integers or decimals and return a double rounded half away from zero.

    Rounds with integer division to avoid double rounding an intermediate quotient. On overflow, falls back to
    floating-point division, as a double that large cannot hold those digits anyway. A zero denominator gives null.
    """
    dividend = f"({numerator})"
    divisor = f"({denominator})"
    scale = 10**digits
    rounding_offset = f"if({dividend} < 0, -1, 1) * abs({divisor})"
    exact_ratio = f"(({dividend} * {2 * scale}BD + {rounding_offset}) div (2 * {divisor})) / {scale}"
    float_ratio = f"try_divide(double{dividend}, double{divisor})"
    return f"if(abs({float_ratio}) < {literal(9e18 / scale)}, {exact_ratio}, {float_ratio})"


def gap_pct(price: str, baseline: str) -> str:
    """Return a price's percentage difference from a positive baseline, rounded half up to an integer."""
    baseline_cents = to_hundredths(only_if(f"{baseline} > 0", baseline))
    return f"int(floor(({to_hundredths(price)} * 200 + {baseline_cents}) / ({baseline_cents} * 2)) - 100)"


def clamp(number: str, low: float, high: float) -> str:
    """Clamp a number to [low, high] as a double. Null maps to `low`."""
    return f"least(greatest({number}, {literal(float(low))}), {literal(float(high))})"
