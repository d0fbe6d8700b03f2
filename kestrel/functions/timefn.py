"""Time parsing and calendar expressions that do not depend on the session time zone.

All instants are built from strings that carry an explicit offset, and
calendar parts are taken from epoch seconds, so the same job gives the same
answer whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_from_date_time(date_col: str | Column, time_col: str | Column) -> Column:
    """``yyyy-MM-dd`` plus ``HH:mm`` read as a UTC instant; null when either does not parse."""
    text = F.concat_ws(" ", F.col(date_col) if isinstance(date_col, str) else date_col,
                       F.col(time_col) if isinstance(time_col, str) else time_col)
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm XXX"))


def utc_from_iso_offset(col: str | Column) -> Column:
    """ISO 8601 with an offset (``2021-03-01T13:00:00+01:00``) to the UTC instant."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def utc_from_day_month(col: str | Column) -> Column:
    """``dd/MM/yyyy HH.mm`` read as a UTC instant."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit("dd/MM/yyyy HH.mm XXX"))


def utc_instant(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> Column:
    """A timestamp literal for a UTC wall-clock time."""
    return F.lit(datetime(year, month, day, hour, minute, tzinfo=timezone.utc))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(c) / 3600), F.lit(24)).cast("int")


def utc_calendar_parts(ts: str) -> dict[str, Column]:
    """Year, month, day and hour of an instant, read in UTC."""
    d = utc_date(ts)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "hour": utc_hour(ts),
    }


def season(month: str | Column) -> Column:
    """Meteorological season: Dec-Feb 1, Mar-May 2, Jun-Aug 3, Sep-Nov 4."""
    m = F.col(month) if isinstance(month, str) else month
    return (F.floor(F.pmod(m, F.lit(12)) / 3) + 1).cast("int")


def whole_seconds(start: str, end: str) -> Column:
    """Full seconds from one timestamp without zone to a later one."""
    gap = F.col(end) - F.col(start)
    part = {p: F.extract(F.lit(p), gap) for p in ("DAY", "HOUR", "MINUTE", "SECOND")}
    part["DAY"] = part["DAY"].cast("long")
    return (part["DAY"] * 86400 + part["HOUR"] * 3600 + part["MINUTE"] * 60 + F.floor(part["SECOND"])).cast("long")
