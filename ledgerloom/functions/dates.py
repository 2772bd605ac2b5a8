"""Date helpers: calendar keys, month buckets and load-time parsing."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default warehouse clock: the last load of the landing history.
DEFAULT_AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)

_DATE_ONLY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_WITH_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:")


def parse_as_of(value: str | dt.datetime | None, now: dt.datetime | None = None) -> dt.datetime:
    """Resolve a load instant.

    ``YYYY-MM-DD`` means 23:59:59 UTC that day; an ISO-8601 date-time is used
    as given (UTC when it has no zone); an empty string or ``None`` means the
    current time; anything else raises ``ValueError``.
    """
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if value is None or value.strip() == "":
        return (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    text = value.strip()
    if _DATE_ONLY.match(text):
        day = dt.date.fromisoformat(text)
        return dt.datetime(day.year, day.month, day.day, 23, 59, 59, tzinfo=dt.timezone.utc)
    try:
        if not _WITH_TIME.match(text):
            raise ValueError(text)
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError as err:
        raise ValueError(f"as_of {value!r} is neither YYYY-MM-DD nor an ISO-8601 date-time") from err
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def as_of_literal(as_of: dt.datetime) -> Column:
    """A timestamp literal for an instant (rendered in the UTC session)."""
    return F.lit(as_of.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")).cast(
        "timestamp"
    )


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (session zone is UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def date_key(col: Column | str) -> Column:
    """``YYYYMMDD`` as an integer, computed arithmetically."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def iso_day_of_week(col: Column | str) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.weekday(c) + 1).cast("int")
