"""Numeric parsing and missing-value handling for clinical text.

The source system encodes missing values in four ways: null, blank text, ``nan`` and the sentinel -1.
"""

from __future__ import annotations

import math

from riskward.functions.sql import Sql, case_when, matches, is_in, replace_pattern

SENTINEL = -1.0

# Stricter than a cast, which also accepts "inf", "1d" and hexadecimal. Checking the pattern first also avoids
# a JVM exception for every invalid value.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_SHORT_POSITIVE_NUMBER_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]*+)?+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]{1,18}+ *+\z"


def _parse_double(text: Sql, null_values: list[float]) -> Sql:
    value = f"try_cast({text} AS double)"
    return case_when(
        [
            # The last branch is sufficient on its own. The others are fast paths that cover nearly all values.
            (f"{text} = '0'", "0D"),
            (f"{text} = '1'", "1D"),
            (matches(text, _SHORT_POSITIVE_NUMBER_PATTERN), value),
            (
                matches(text, _NUMBER_PATTERN),
                f"if({is_in(value, null_values)}, NULL, {value})",
            ),
        ]
    )


def parse_number(text: Sql) -> Sql:
    """Parse text as a finite decimal number, or return null. The sentinel is treated as an ordinary number."""
    return _parse_double(text, [math.inf, -math.inf])


def measurement(text: Sql) -> Sql:
    """Like ``parse_number``, but also maps the sentinel to null."""
    return _parse_double(text, [SENTINEL, math.inf, -math.inf])


def is_integer(text: Sql) -> Sql:
    """Check whether the text is an integer of at most 18 digits, which always fits in a bigint."""
    return matches(text, _INTEGER_PATTERN)


def is_blank(text: Sql) -> Sql:
    """Check whether the text is empty or only spaces. Other whitespace does not count as blank."""
    return f"(trim({text}) = '')"


def is_nan(text: Sql) -> Sql:
    return f"(octet_length(trim({text})) = 3 AND lower(trim({text})) = 'nan')"


def is_sentinel(text: Sql) -> Sql:
    """Check whether the text is a number equal to -1, in any notation."""
    is_negative_number = (
        f"startswith(ltrim({text}), '-') AND {matches(text, _NUMBER_PATTERN)}"
    )
    return f"({is_negative_number} AND try_cast({text} AS double) = {SENTINEL}D)"


def is_empty(text: Sql) -> Sql:
    """Check whether the text is null, blank or ``nan``. Never returns null."""
    return f"({text} IS NULL OR {is_blank(text)} OR {is_nan(text)})"


def is_missing(text: Sql) -> Sql:
    """Check whether the text is empty (see ``is_empty``) or the sentinel. Never returns null."""
    return f"({is_empty(text)} OR {is_sentinel(text)})"


def present(text: Sql) -> Sql:
    """Return the text unchanged, or null if it is missing."""
    return f"if({is_missing(text)}, NULL, {text})"


def finite_or_null(value: Sql) -> Sql:
    """Replace NaN and infinite doubles with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def observed(value: Sql) -> Sql:
    """Like ``finite_or_null``, but also maps the sentinel to null."""
    return f"if(abs({value}) < double('inf') AND {value} != {SENTINEL}D, {value}, NULL)"


def truncate(value: Sql) -> Sql:
    """Truncate a double toward zero. The result is still a double, so large values cannot overflow."""
    return f"({value} - {value} % 1D)"


def strip_non_numeric(text: Sql) -> Sql:
    """Keep only digits and dots. Missing values become null first, so the sentinel does not turn into 1."""
    return replace_pattern(present(text), "[^0-9.]+")


def format_as_float(text: Sql) -> Sql:
    """Format integers like ``3.0``, to match category levels that were round-tripped through a float column."""
    return f"if({is_integer(text)}, concat(try_cast({text} AS bigint), '.0'), {text})"
