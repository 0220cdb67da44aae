"""UTC calendar parts of timestamps, whatever the session's time zone.

Spark renders a timestamp in the session zone when it takes its date, hour
or text form.  These functions work on the instant's microseconds since the
epoch instead, so dates and hours are UTC in any session (daylight-saving
changes included).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000

# Units :func:`utc_trunc` accepts, with their length in microseconds.
TRUNC_UNITS = {"day": MICROS_PER_DAY, "hour": MICROS_PER_HOUR, "minute": MICROS_PER_MINUTE}


def _floor_to(micros: Column, size: int) -> Column:
    """``micros`` rounded down to a multiple of ``size`` (exact integer arithmetic)."""
    return micros - F.pmod(micros, F.lit(size))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    days = (_floor_to(F.unix_micros(ts), MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def utc_format(ts: Column, pattern: str) -> Column:
    """The instant's UTC date as text (patterns of ``y``, ``M`` and ``d``), or
    its UTC hour (``HH``) or minute (``mm``) as two digits."""
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    if pattern == "HH":
        return _two_digits(F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)))
    if pattern == "mm":
        return _two_digits(F.floor(F.pmod(micros_of_day, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)))
    if re.fullmatch(r"[yMd\-/. ]+", pattern):
        # A date has no zone, so formatting it gives the same text in any session.
        return F.date_format(utc_date(ts), pattern)
    raise ValueError(f"unsupported UTC pattern {pattern!r}")


def utc_trunc(unit: str, ts: Column) -> Column:
    """The instant truncated to a UTC day, hour or minute, still an instant."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), TRUNC_UNITS[unit]))
