"""Arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Nothing here depends on the session time zone. ``date_trunc`` and ``unix_timestamp`` do, and
would shift timestamps that fall in a daylight saving gap, so the library does not use them.
"""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    cos,
    expr,
    lit,
    pmod,
    sin,
    substring_index,
    to_date,
    window,
)

from zonecast.defaults import BIN_MINUTES

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
BINS_PER_HOUR = 60 // BIN_MINUTES
BINS_PER_DAY = 24 * BINS_PER_HOUR
BINS_PER_WEEK = 7 * BINS_PER_DAY


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ'{value.isoformat(' ')}'")


def minute_interval(minutes: int) -> Column:
    """Return an interval of the given number of minutes."""
    return expr(f"INTERVAL {minutes} MINUTES")


def microsecond_interval() -> Column:
    """Return an interval of one microsecond, the resolution of a timestamp."""
    return expr("INTERVAL 1 MICROSECOND")


def in_time_range(ts: Column | str, start: datetime, end: datetime) -> Column:
    """Return whether ``ts`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (_to_column(ts) >= timestamp_literal(start)) & (
        _to_column(ts) < timestamp_literal(end)
    )


def bin_start(ts: Column | str, bin_minutes: int = BIN_MINUTES) -> Column:
    """Floor ``ts`` to a multiple of ``bin_minutes`` minutes.

    Uses a tumbling window: Spark allows one per projection and drops rows with a null timestamp.
    """
    return window(ts, f"{bin_minutes} minutes")["start"]


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock difference ``end - start`` in microseconds."""
    return call_function(
        "div", _to_column(end) - _to_column(start), microsecond_interval()
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock difference ``end - start`` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC wall-clock timestamp."""
    return timestamp_literal(EPOCH) + microsecond_interval() * micros


def to_bin_index(ts: Column | str) -> Column:
    """Return the index of the bin containing ``ts``, counted from the first bin of year 1."""
    return call_function(
        "div",
        _to_column(ts) - timestamp_literal(datetime.min),
        minute_interval(BIN_MINUTES),
    )


def ceil_bin_index(ts: Column | str) -> Column:
    """Return the index of the first bin that starts at or after ``ts``."""
    return to_bin_index(
        _to_column(ts) + (minute_interval(BIN_MINUTES) - microsecond_interval())
    )


def bin_index_to_timestamp(bin_index: Column | str) -> Column:
    """Return the start timestamp of the bin at ``bin_index``."""
    return timestamp_literal(datetime.min) + minute_interval(BIN_MINUTES) * _to_column(
        bin_index
    )


def format_day(ts: Column | str) -> Column:
    """Format ``ts`` as 'YYYY-MM-DD'."""
    return to_date(ts).cast("string")


def format_month(ts: Column | str) -> Column:
    """Format ``ts`` as 'YYYY-MM'."""
    return substring_index(format_day(ts), "-", 2)


def encode_cyclical_hour(hour: Column | str) -> dict[str, Column]:
    """Encode the hour as sine and cosine features, so that 23:00 is adjacent to midnight."""
    # Reduce modulo 24 first: a very large hour could overflow to an infinite angle, whose sine is NaN.
    angle = math.tau * pmod(_to_column(hour), lit(24)) / 24
    return {"hour_sin": sin(angle), "hour_cos": cos(angle)}
