"""Date and time Column helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"
END_OF_TIME = "2199-12-31 00:00:00"


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zoneless timestamp."""
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A zoneless timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def end_of_time() -> Column:
    """The open end of a validity interval."""
    return ntz(END_OF_TIME)


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zoneless timestamp."""
    return F.timestamp_diff("SECOND", epoch_ntz(), _col(c))


def from_epoch_seconds(c: str | Column) -> Column:
    """The zoneless timestamp that many seconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", _col(c), epoch_ntz())


def ntz_to_instant(c: str | Column) -> Column:
    """A zoneless timestamp read as UTC wall time, as an instant (``timestamp``), whatever the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(c)))


def instant_to_ntz(c: str | Column) -> Column:
    """An instant as its UTC wall time (``timestamp_ntz``), whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch_ntz())


def time_parts(ts: str | Column) -> dict[str, Column]:
    """Zero-padded text parts of a zoneless timestamp: year, month, date (day of month), hour."""
    t = _col(ts)
    return {
        "year": F.lpad(F.year(t).cast("string"), 4, "0"),
        "month": F.lpad(F.month(t).cast("string"), 2, "0"),
        "date": F.lpad(F.dayofmonth(t).cast("string"), 2, "0"),
        "hour": F.lpad(F.hour(t).cast("string"), 2, "0"),
    }


def shift_date(c: str | Column, days: int) -> Column:
    """The calendar date of a timestamp plus a number of days."""
    return F.date_add(F.to_date(_col(c)), days)


def parse_ntz(c: str | Column, pattern: str) -> Column:
    """Text parsed with a datetime pattern into a zoneless timestamp; null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(pattern)).cast("timestamp_ntz")


def format_instant_utc(c: str | Column, pattern: str) -> Column:
    """An instant written in UTC with a datetime pattern, whatever the session zone."""
    return F.date_format(instant_to_ntz(c), pattern)


def month_index(c: str | Column) -> Column:
    """Months since January 1970 of a date or timestamp (for gap filling by calendar month)."""
    t = _col(c)
    return (F.year(t) - 1970) * 12 + F.month(t) - 1


def convert_timestamp(c: str | Column, in_pattern: str, out_pattern: str | None = None,
                      zone: str | None = None) -> Column:
    """Parses text with ``in_pattern`` (e.g. ``M/d/yyyy H:m``); optionally reads it as wall time in
    ``zone`` and converts to UTC; optionally formats the result with ``out_pattern``."""
    ts = F.try_to_timestamp(_col(c), F.lit(in_pattern)).cast("timestamp_ntz")
    if zone:
        ts = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    return F.date_format(ts, out_pattern) if out_pattern else ts
