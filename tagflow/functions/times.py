"""UTC date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_LOCAL = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)
_ISO_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def instant(moment: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return timestamp_micros(lit(_to_micros(moment - _EPOCH)))


def shift_timestamp(time: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + _to_micros(duration))


def within(time: Column, as_of: Column, lookback: timedelta) -> Column:
    """Return whether `time` is at or after `as_of - lookback`, with no upper bound."""
    return time >= shift_timestamp(as_of, -lookback)


def period_index(time: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to `time`, rounded down."""
    micros = unix_micros(time)
    period_micros = lit(_to_micros(period))
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return timestamp_micros(unix_date(date).cast("bigint") * _to_micros(DAY))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    with_offset = when(text.rlike(rf"{_ISO_LOCAL}\z"), concat(text, lit("Z"))).when(
        text.rlike(rf"{_ISO_LOCAL}{_ISO_OFFSET}\z"), text
    )
    return with_offset.try_cast("timestamp_ltz")
