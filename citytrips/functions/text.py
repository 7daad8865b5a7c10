"""Strict parsers for numeric and timestamp strings. Malformed input yields null.

Spark's built-in casts are too lenient: they accept ``NaN``, ``1d``, ``2025-1`` or a timestamp with
a time zone. Values are therefore validated with a regex before being cast.

Each function takes a column name and returns a SQL expression, so all columns of a delivery can be
cast in a single ``selectExpr``.
"""

from __future__ import annotations

# Possessive quantifiers keep matching linear on malformed input with thousands of digits.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
EXPONENT_PATTERN = r"[eE][+-]?[0-9]++"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
SECONDS_PATTERN = r":[0-5][0-9]"


def matches(name: str, pattern: str) -> str:
    """Check that the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return rf"{name} RLIKE r'\A(?:{pattern})\z'"


def _cast_if_matches(name: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({name})"
    return f"if({matches(trimmed, pattern)}, try_cast({trimmed} AS {sql_type}), NULL)"


def is_plain_number(name: str) -> str:
    """Check that the string is a decimal number with an optional sign and no exponent."""
    return matches(f"trim({name})", NUMBER_PATTERN)


def parse_int(name: str) -> str:
    """Parse a plain number as a 32-bit integer, truncating toward zero. Overflow yields null.

    The fraction is stripped from the string because a double would round 0.99999999999999999 to 1.
    """
    integer_part = f"substring_index(trim({name}), '.', 1)"
    value = f"if({integer_part} IN ('', '+', '-'), 0, try_cast({integer_part} AS INT))"
    return f"if({is_plain_number(name)}, {value}, NULL)"


def parse_double(name: str) -> str:
    """Parse a number with an optional exponent as the nearest double."""
    return _cast_if_matches(name, f"{NUMBER_PATTERN}(?:{EXPONENT_PATTERN})?", "DOUBLE")


def parse_meter_time(name: str) -> str:
    """Parse a full date and time separated by a space or ``T``."""
    return _cast_if_matches(
        name,
        f"{DATE_PATTERN}[ T]{HOUR_MINUTE_PATTERN}{SECONDS_PATTERN}",
        "TIMESTAMP_NTZ",
    )


def parse_request_time(name: str) -> str:
    """Parse like ``parse_meter_time``, but allow omitting the seconds or the entire time of day."""
    return _cast_if_matches(
        name,
        f"{DATE_PATTERN}(?:[ T]{HOUR_MINUTE_PATTERN}(?:{SECONDS_PATTERN})?)?",
        "TIMESTAMP_NTZ",
    )
