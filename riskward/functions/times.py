"""Parse and convert source system dates, timestamps and times of day, independently of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date as calendar_date

from riskward.functions.sql import Sql, case_when, literal, matches, replace_pattern
from riskward.functions.values import truncate

HOSPITAL_ZONE = "America/Chicago"

# Time zone suffixes of source timestamps. The source writes "CDT" year-round to mean hospital local time.
ZONES = {"CDT": HOSPITAL_ZONE, "CST": "-06:00", "UTC": "UTC"}

DAY_SECONDS = 86400
_SOURCE_EPOCH_SECONDS = (
    calendar_date(1970, 1, 1) - calendar_date(1841, 1, 1)
).days * DAY_SECONDS
_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_date(text: Sql) -> Sql:
    """Parse a month/day/year date; null if the text is not a valid date."""
    return f"if({matches(text, _DATE_PATTERN)}, try_cast({replace_pattern(text, _DATE_PATTERN, '$3-$1-$2')} AS date), NULL)"


def parse_timestamp(text: Sql, zones: Mapping[str, str] = ZONES) -> Sql:
    """Parse text like ``5795991192[clock 2] CDT`` into a timestamp; null if it is invalid.

    The digits are wall-clock seconds since 1841 in the time zone given by the suffix. Everything from the first
    carriage return on is a comment. A DST overlap resolves to the earlier instant; times in a DST gap shift forward.
    """
    seconds = f"try_cast(regexp_extract({text}, '^[0-9]+', 0) AS bigint)"
    local_timestamp = f"timestamp_seconds({seconds} - {_SOURCE_EPOCH_SECONDS})"
    return case_when(
        (
            matches(text, rf"\A[0-9]{{1,10}}+(?![0-9])[^\r]*+(?<=[^A-Z]{suffix})"),
            f"to_utc_timestamp({local_timestamp}, {literal(zone)})",
        )
        for suffix, zone in zones.items()
    )


def to_local_time(timestamp: Sql, zone: str = HOSPITAL_ZONE) -> Sql:
    """Convert a timestamp to local time (``timestamp_ntz``) in the given time zone."""
    micros = f"unix_micros(from_utc_timestamp({timestamp}, {literal(zone)}))"
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def to_local_date(timestamp: Sql, zone: str = HOSPITAL_ZONE) -> Sql:
    """Convert a timestamp to a date in the given time zone."""
    return f"CAST({to_local_time(timestamp, zone)} AS date)"


def truncate_to_utc_hour(timestamp: Sql) -> Sql:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def minute_of_day(seconds: Sql) -> Sql:
    """Convert a count of seconds to fractional minutes since midnight."""
    return f"(pmod({seconds}, {DAY_SECONDS}D) / 60)"


def second_of_day(seconds: Sql) -> Sql:
    """Convert a count of seconds to whole seconds since midnight."""
    return f"CAST(pmod({truncate(seconds)}, {DAY_SECONDS}D) AS int)"


def make_local_timestamp(day: Sql, seconds: Sql) -> Sql:
    """Build a ``timestamp_ntz`` from a date and seconds since midnight, ignoring DST transitions."""
    return f"timestampadd(SECOND, {seconds}, CAST({day} AS timestamp_ntz))"


def extract_event_minutes(text: Sql, event: str = "Anesthesia Start") -> Sql:
    """Extract the first ``HHMM: <event>`` time in an event list as minutes since midnight; null if there is none."""
    pattern = rf"(?<![0-9])([0-9]++): \Q{event}\E"
    hhmm = f"regexp_extract({text}, {literal(pattern)}, 1)"
    hours = f"try_cast(left({hhmm}, 2) AS double)"
    minutes = f"try_cast(substring({hhmm}, 3) AS double)"
    return f"if(length({hhmm}) >= 3, {hours} * 60 + {minutes}, NULL)"
