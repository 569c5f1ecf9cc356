"""Expressions for formatting numbers and phrases in French."""

from marketlens.functions.sql import call, literal

THOUSANDS_SEPARATOR = "\N{NARROW NO-BREAK SPACE}"


def number(value: str, digits: int = 0) -> str:
    """Format a number rounded half up, with a decimal comma, thousands separators and no trailing zeros."""
    pattern = "#,##0." + "#" * digits if digits else "#,##0"
    return f"translate(format_number(round({value}, {digits}), '{pattern}'), ',.', '{THOUSANDS_SEPARATOR},')"


def price_per_m2(price: str) -> str:
    return format_phrase("{} €/m²", number(price))


def choose_text(condition: str, true_text: str, false_text: str) -> str:
    """Choose between two string literals based on `condition`."""
    return f"if({condition}, {literal(true_text)}, {literal(false_text)})"


def format_count(value: str, singular: str, plural: str, digits: int = 0) -> str:
    """Format a number with its noun. French uses the plural from two upwards."""
    return format_phrase(
        "{} {}",
        number(value, digits),
        choose_text(f"abs(round({value}, {digits})) >= 2", plural, singular),
    )


def format_phrase(template: str, *values: str) -> str:
    """Fill each '{}' placeholder in the template. The result is null if any value is null, so the phrase is omitted."""
    first, *rest = template.split("{}")
    parts = [literal(first)]
    for value, text in zip(values, rest, strict=True):
        parts += [f"string({value})", literal(text)]
    return call("concat", parts)
