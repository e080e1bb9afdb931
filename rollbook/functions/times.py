"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, make_dt_interval, unix_micros


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in seconds, with microsecond precision."""
    return (col(end_col) - col(start_col)).cast("decimal(24,6)")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    seconds = unix_micros(timestamp).cast("decimal(20,0)") / 1_000_000
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + make_dt_interval(secs=seconds)


def epoch_micros(time_col: str) -> Column:
    """Convert ``time_col`` to microseconds since the Unix epoch."""
    return (
        (col(time_col) - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
            "decimal(24,6)"
        )
        * 1_000_000
    ).cast("bigint")
