"""Column expressions shared by the operators.

All time arithmetic works on epoch microseconds, so UTC dates and 15-minute
slots do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / MICROS_PER_DAY).cast("int"))


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).date() if value.tzinfo else value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def dates_between(first, last) -> list[dt.date]:
    """Every date of an inclusive range."""
    first, last = as_date(first), as_date(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def as_instant(value: str | dt.date | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime; naive input is read as UTC."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value
    if isinstance(value, dt.date):
        return utc_midnight(value)
    return as_instant(dt.datetime.fromisoformat(str(value).replace("Z", "+00:00")))


def time_in_days(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """``start <= UTC date(c) <= end`` as a range on the raw timestamp.

    Comparing the timestamp itself (not a derived date) lets Spark push the
    predicate into the Parquet scan and skip row groups.
    """
    lo = utc_midnight(as_date(start))
    hi = utc_midnight(as_date(end) + dt.timedelta(days=1))
    return (col(c) >= F.lit(lo)) & (col(c) < F.lit(hi))


def time_between(c: str | Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """Half-open ``lo <= c < hi`` on instants."""
    return (col(c) >= F.lit(as_instant(lo))) & (col(c) < F.lit(as_instant(hi)))


def slot_start(c: str | Column, minutes: int = 15) -> Column:
    """Start of the UTC slot of ``minutes`` holding the timestamp; a boundary opens its slot."""
    step = minutes * MICROS_PER_MINUTE
    return F.timestamp_micros(F.floor(F.unix_micros(col(c)) / step).cast("long") * step)


def floor_to_slot(value: dt.datetime, minutes: int = 15) -> dt.datetime:
    value = as_instant(value).astimezone(dt.timezone.utc)
    return value.replace(minute=value.minute - value.minute % minutes, second=0, microsecond=0)


def hhmm(c: str | Column) -> Column:
    """``HH:mm`` of a timestamp in UTC."""
    minute_of_day = F.pmod(F.floor(F.unix_micros(col(c)) / MICROS_PER_MINUTE), 1440)
    return F.format_string("%02d:%02d", (minute_of_day / 60).cast("int"), (minute_of_day % 60).cast("int"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round_half_even(x: str | Column, digits: int) -> Column:
    """Round a double the way Python's float ``round`` does: scale, round half to even, unscale."""
    scale = float(10 ** digits)
    return F.rint(col(x) * scale) / scale


def portable_hash(s: str | Column) -> Column:
    """An integer in [0, 2^32) from the first 8 hex digits of MD5; easy to reproduce in any engine."""
    return F.conv(F.substring(F.md5(col(s).cast("string")), 1, 8), 16, 10).cast("bigint")


def as_text(c: str | Column, missing: str = "unknown") -> Column:
    """An attribute as text (integers in plain decimal), ``missing`` when NULL."""
    return F.coalesce(col(c).cast("string"), F.lit(missing))
