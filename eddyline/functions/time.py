"""Epoch-aligned windows and UTC date and time formatting.

For a given size and slide, the window with index ``k`` covers ``[k * slide, k * slide + size)``, measured from
the epoch. Indexing windows allows all windows containing a row to be expressed as a single integer range.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    explode,
    format_string,
    lit,
    lpad,
    month,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def trigger(every: timedelta | None) -> dict[str, str | bool]:
    """Build ``DataStreamWriter.trigger`` kwargs for the interval ``every``, or for ``availableNow`` if it is None."""
    return (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def pane_number(timestamp: Column | str, size: timedelta) -> Column:
    """Return the index of the tumbling window containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(size))


def window_start(timestamp: Column | str, size: timedelta) -> Column:
    """Return the start of the tumbling window containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(size))))


def window_max_timestamp(timestamp: Column | str, size: timedelta) -> Column:
    """Return the last millisecond of the tumbling window containing ``timestamp``."""
    return shift_time(window_start(timestamp, size), size - MILLISECOND)


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of length ``size`` that start at every multiple of ``slide``."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if min(self.size, self.slide) <= timedelta(0):
            raise ValueError("window size and slide must be positive")

    def first(self, timestamp: Column | str) -> Column:
        """Return the index of the earliest window that ends after ``timestamp``."""
        return (
            floor_div(
                unix_micros(timestamp) - to_micros(self.size), to_micros(self.slide)
            )
            + 1
        )

    def last(self, timestamp: Column | str) -> Column:
        """Return the index of the latest window that starts at or before ``timestamp``."""
        return pane_number(timestamp, self.slide)

    def start(self, number: str) -> Column:
        """Return the window start, given the name of the window index column."""
        return timestamp_micros(col(number) * to_micros(self.slide))

    def end(self, number: str) -> Column:
        """Return the exclusive window end, given the name of the window index column."""
        return shift_time(self.start(number), self.size)


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or no rows if the range is empty."""
    return explode(when(first <= last, sequence(first, last)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(pane_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(pane_number(timestamp, HOUR), lit(24))


def format_year_month(timestamp: Column | str) -> Column:
    """Format the UTC year and month as ``yyyyMM``, e.g. ``202312``."""
    date = utc_date(timestamp)
    return lpad((year(date) * 100 + month(date)).cast("string"), 6, "0")


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HH:mm``, e.g. ``09:40``."""
    return format_string(
        "%02d:%02d", utc_hour(timestamp), pmod(pane_number(timestamp, MINUTE), lit(60))
    )
