"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from loadsweep.functions.numbers import floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Rows with an arrival delay above this threshold are considered late.
LATE_THRESHOLD_SECONDS = 300


def period_index(ts: str, seconds: int) -> str:
    """Return the index of the epoch-aligned window of length `seconds` that contains `ts`."""
    return f"floor(unix_seconds({ts}) / {seconds})"


def period_start(ts: str, seconds: int) -> str:
    """Return the start of the epoch-aligned window of length `seconds` that contains `ts`."""
    return f"timestamp_seconds({period_index(ts, seconds)} * {seconds})"


def utc_date(ts: str) -> str:
    """Return the UTC date of `ts`."""
    return f"date_from_unix_date(int({period_index(ts, DAY)}))"


def add_seconds(ts: str, seconds: str | int) -> str:
    """Add an integer number of seconds to `ts`."""
    return f"timestamp_micros(unix_micros({ts}) + ({seconds}) * {MICROS_PER_SECOND}L)"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from `start` to `end`."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND})"


def is_late(event_ts: str, arrival_ts: str) -> str:
    """Check whether a row arrived more than `LATE_THRESHOLD_SECONDS` after its event time."""
    return f"({arrival_ts} > {add_seconds(event_ts, LATE_THRESHOLD_SECONDS)})"
