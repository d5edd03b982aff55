"""Timestamp, duration and UTC calendar helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    trunc,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A log row is late if it arrives more than this long after its event time.
ALLOWED_DELAY = timedelta(minutes=10)


def as_utc(ts: datetime) -> datetime:
    """Convert ``ts`` to UTC; naive datetimes are assumed to be in UTC already."""
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def timestamp_literal(ts: datetime) -> Column:
    """Return ``ts`` as a timestamp literal."""
    return expr(f"TIMESTAMP_LTZ '{as_utc(ts).isoformat()}'")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(unix_micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=unix_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Unlike interval arithmetic, this is unaffected by DST."""
    return F.unix_micros(end) - F.unix_micros(start)


def shifted(ts: Column | str, duration: timedelta) -> Column:
    """Return the timestamp exactly ``duration`` after ``ts``."""
    return timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``duration`` containing ``ts``."""
    epoch_micros = F.unix_micros(ts)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_index(ts, timedelta(days=1)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month containing ``ts``."""
    return trunc(utc_date(ts), "month")


def in_month(column: str, month: date) -> Column:
    """Check that ``column`` is in the UTC ``month``, using a range to allow predicate pushdown."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (col(column) >= timestamp_literal(start)) & (
        col(column) < timestamp_literal(end)
    )


def is_late(event_time_col: str) -> Column:
    """Check whether ``received_at`` is more than `ALLOWED_DELAY` after ``event_time_col``."""
    return micros_between(event_time_col, "received_at") > to_micros(ALLOWED_DELAY)
