"""Column expressions for `timestamp_ntz` values in UTC. All are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, regexp_extract, substring, when

_EPOCH = datetime(1970, 1, 1)
_LOCAL_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_LOCAL_TIMESTAMP_PATTERN})(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def timestamp_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def timestamp_to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", timestamp - timestamp_literal(_EPOCH), lit(timedelta(microseconds=1))
    )


def micros_to_timestamp(micros: Column) -> Column:
    return timestamp_literal(_EPOCH) + micros * lit(timedelta(microseconds=1))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string with an optional offset into a UTC timestamp. Return null for invalid input."""
    local_time = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return when(substring(text, -6, 1).isin("+", "-"), local_time - offset).otherwise(
        local_time
    )


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains `timestamp`."""
    return call_function("div", timestamp - timestamp_literal(datetime.min), lit(width))


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Return the start of the time bucket that contains `timestamp`."""
    return timestamp_literal(datetime.min) + time_bucket_index(timestamp, width) * lit(
        width
    )
