"""Arithmetic on epoch milliseconds.

All helpers use integer arithmetic, so results are independent of the session time zone and are
also valid for timestamps before 1970.
"""

from collections.abc import Iterable
from datetime import date
from time import time_ns

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    unix_millis,
)

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinels for unbounded start and end times, with headroom to avoid arithmetic overflow.
MIN_TIME = -(2**62)
MAX_TIME = 2**62

# Start and end timestamps, both inclusive.
TimeRange = tuple[int, int]


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def floor_to(time_col: Column | str, interval_ms: int) -> Column:
    """Round ``time_col`` down to the start of its epoch-aligned interval."""
    time_col = _to_column(time_col)
    return time_col - pmod(time_col, lit(interval_ms))


def utc_date(time_col: Column | str) -> Column:
    """Return the UTC date of ``time_col``."""
    return date_from_unix_date(floor(_to_column(time_col) / DAY).cast("int"))


def arrival_ms() -> Column:
    """Return the ``arrived_at`` column, floored to epoch milliseconds."""
    return unix_millis("arrived_at")


def in_time_ranges(time_col: str, ranges: Iterable[TimeRange]) -> Column:
    """Build a predicate that matches any of the ``ranges`` and supports row group pruning."""
    predicates = [
        f"({time_col} >= {start} AND {time_col} <= {end})" for start, end in ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def now_ms() -> int:
    """Return the current system time in epoch milliseconds."""
    return time_ns() // 1_000_000


def day_start_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY
