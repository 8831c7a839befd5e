"""Exact integer arithmetic on epoch times.

Spark timestamps have only microsecond precision and ``/`` casts to double, so times are stored as
``bigint`` nanoseconds or milliseconds and divided with ``div``. All results round down, including
times before 1970, and are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    struct,
)

NS_PER_MS = 1_000_000
NS_PER_SECOND = 1_000_000_000
SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    value = _to_column(value)
    return value - pmod(value, lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide ``value`` by ``divisor``, rounding down to an integer."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def epoch_ns(seconds: Column | str, nanos: Column | str) -> Column:
    """Combine epoch seconds and a nanosecond offset into epoch nanoseconds."""
    return _to_column(seconds) * NS_PER_SECOND + _to_column(nanos)


def split_ns(ns: Column | str) -> Column:
    """Convert epoch nanoseconds to the ``struct<seconds, nano_adjust>`` storage format."""
    return struct(
        floor_div(ns, NS_PER_SECOND).alias("seconds"),
        pmod(ns, lit(NS_PER_SECOND)).cast("int").alias("nano_adjust"),
    )


def join_ns(time_struct: Column | str) -> Column:
    """Convert a :func:`split_ns` struct back to epoch nanoseconds."""
    time_struct = _to_column(time_struct)
    return epoch_ns(time_struct["seconds"], time_struct["nano_adjust"])


def ns_to_ms(ns: Column | str) -> Column:
    """Convert epoch nanoseconds to epoch milliseconds, rounding down."""
    return floor_div(ns, NS_PER_MS)


def period_start_ms(ns: Column | str, period_ms: int) -> Column:
    """Return the start, in epoch milliseconds, of the epoch-aligned period containing ``ns``."""
    return call_function("div", floor_to(ns, period_ms * NS_PER_MS), lit(NS_PER_MS))


def extent_ns(start_ns: Column | str, end_ms: Column | str) -> Column:
    """Return the duration in nanoseconds.

    The start is exact but the end is rounded down, so very short calls can have a negative result.
    """
    return _to_column(end_ms) * NS_PER_MS - _to_column(start_ns)


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(ms, DAY_MS))


def utc_hour(ms: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return pmod(floor_div(ms, HOUR_MS), lit(24)).cast("int")
