"""Conversions for UTC ``timestamp_ntz`` values that are independent of the session time zone.

Spark's ``unix_micros`` and ``date_trunc`` interpret a ``timestamp_ntz`` in the session time zone,
which shifts it and gives wrong results around DST transitions. Interval arithmetic avoids this.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    make_dt_interval,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Inclusive bounds of years 1 to 9999, in microseconds since the epoch.
MIN_EPOCH_MICROS = -62_135_596_800_000_000
MAX_EPOCH_MICROS = 253_402_300_799_999_999


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal, converting timezone-aware values to UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the epoch."""
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def epoch_millis(timestamp: Column) -> Column:
    """Convert ``timestamp`` to milliseconds since the epoch, rounding toward negative infinity."""
    micros = epoch_micros(timestamp)
    return call_function("div", micros - pmod(micros, lit(1000)), lit(1000))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; null outside years 1 to 9999."""
    in_range = micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS)
    return when(in_range, expr(_EPOCH) + expr(_MICROSECOND) * micros)


def ntz_to_timestamp(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(timestamp))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(timestamp))


def start_of_window(timestamp: Column, duration: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned tumbling window, preserving nulls."""
    duration_micros = duration // timedelta(microseconds=1)
    return timestamp - expr(_MICROSECOND) * pmod(
        epoch_micros(timestamp), lit(duration_micros)
    )


def start_of_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
