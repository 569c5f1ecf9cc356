"""Strict parsers for string columns. Malformed values become null instead of raising an error."""

from marketlens.functions.sql import literal, only_if

DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
COUNT_PATTERN = r"\A *[0-9]{1,9} *\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECONDS_PER_DAY = 86_400


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return only_if(
        f"{text} RLIKE {literal(pattern)}", f"try_cast({text} AS {data_type})"
    )


def blank_to_null(text: str) -> str:
    return only_if(f"{text} != ''", text)


def parse_decimal(text: str) -> str:
    """Parse digits with an optional minus sign and fraction, rejecting exponents, commas, 'NaN' and inner spaces."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def parse_count(text: str) -> str:
    """Parse a count of one to nine digits, so the result always fits in an int."""
    return _cast_if_matches(text, COUNT_PATTERN, "int")


def parse_iso_date(text: str) -> str:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")


def first_list_item(text: str) -> str:
    """Return the trimmed first item of a semicolon-delimited list."""
    return f"trim(substring_index({text}, ';', 1))"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(number: str) -> str:
    """Replace infinite and NaN values with null."""
    return only_if(is_finite(number), number)


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
