"""Arithmetic on `TIMESTAMP_NTZ` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit

HOUR_SECONDS = 3600
WEEK_SECONDS = 7 * 24 * HOUR_SECONDS

# Default reference time for computing ages. Jobs never use the system clock for this, so reruns
# are deterministic.
DEFAULT_AS_OF = "2025-03-31 08:00:00"

# A Monday at 08:00, which is when each refresh week starts.
_PERIOD_ORIGIN_SQL = "TIMESTAMP_NTZ '1970-01-05 08:00:00'"


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Create a `TIMESTAMP_NTZ` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor((end - start).cast("decimal(18, 6)")).cast("bigint")


def _truncate_to_period(timestamp: str, period_seconds: int) -> Column:
    offset_sql = f"pmod(CAST({timestamp} - {_PERIOD_ORIGIN_SQL} AS DECIMAL(18, 6)), {period_seconds})"
    return expr(f"{timestamp} - make_dt_interval(0, 0, 0, {offset_sql})")


def week_start(timestamp: str) -> Column:
    """Return the latest Monday 08:00:00 at or before a timestamp."""
    return _truncate_to_period(timestamp, WEEK_SECONDS).alias("week_start")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return _truncate_to_period(timestamp, HOUR_SECONDS).alias("hour_start")
