"""Parse exported strings into typed values. Malformed input never raises, even in ANSI mode.

Spark's built-in casts are too permissive (``5d``, ``NaN``, ``2024-5``), so values are validated
with a regex first.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.text import WHITESPACE_PATTERN, trim_text

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_EPOCH_SECONDS_RANGE = -62_135_596_800, 253_402_300_799


def to_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null if invalid."""
    number = _trim_and_match(text, _NUMBER_PATTERN).cast("double")
    return F.when(F.abs(number) < inf, number)


def to_count(text: Column | str) -> Column:
    """Parse a long, truncating toward zero. Return 0 if missing, malformed or out of range."""
    simple_integer = _trim_and_match(text, "[0-9]{1,18}").cast("long")
    return F.coalesce(
        simple_integer, _extract_integer_part(text).try_cast("long"), F.lit(0)
    )


def to_instant(text: Column | str, *formats: str) -> Column:
    """Parse an ISO date or datetime as a timestamp, defaulting to UTC. Return null if invalid.

    ``formats`` are fallback datetime patterns, such as ``MM/dd/yyyy``, also parsed as UTC.
    """
    iso_with_zone = F.coalesce(
        F.concat(_trim_and_match(text, _DATE_PATTERN + _TIME_PATTERN), F.lit("Z")),
        _trim_and_match(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
        F.concat(_trim_and_match(text, _DATE_PATTERN), F.lit(" 00:00:00Z")),
    )
    utc_text = F.concat(trim_text(text), F.lit(" Z"))
    fallbacks = [
        F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")) for pattern in formats
    ]
    valid_fallbacks = [
        F.when(F.unix_seconds(ts).between(*_EPOCH_SECONDS_RANGE), ts)
        for ts in fallbacks
    ]
    return F.coalesce(F.try_to_timestamp(iso_with_zone), *valid_fallbacks)


def _extract_integer_part(text: Column | str) -> Column:
    """Extract the sign and integer digits using string operations to avoid rounding."""
    mantissa, integer_part, exponent = (
        F.regexp_extract(
            text, rf"\A{WHITESPACE_PATTERN}*+(([-+0-9]*)[.0-9]*)[eE]?([-+0-9]*)", group
        )
        for group in (1, 2, 3)
    )
    decimal_position = F.length(integer_part) + F.zeroifnull(exponent.try_cast("int"))
    in_range = F.abs(_trim_and_match(text, _NUMBER_PATTERN).cast("double")).between(
        1, 1e19
    )
    return F.when(
        in_range, F.rpad(F.replace(mantissa, F.lit(".")), decimal_position, "0")
    )


def _trim_and_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    return F.get(
        F.regexp_extract_all(
            text, F.lit(rf"\A{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z")
        ),
        0,
    )
