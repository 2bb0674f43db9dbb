"""Epoch-millisecond conversion and calendar parts.

All results are ``TIMESTAMP_NTZ`` computed by interval arithmetic from the Unix
epoch, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unix epoch as a wall-clock timestamp literal.
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _epoch() -> Column:
    return F.expr(EPOCH)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts) -> Column:
    """Epoch milliseconds to a UTC wall-clock timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts).cast("long"), _epoch())


def epoch_ms_to_second(ts) -> Column:
    """Epoch milliseconds to a UTC wall-clock timestamp cut to whole seconds (``ts div 1000``)."""
    return F.timestamp_add("SECOND", F.floor(_col(ts).cast("long") / 1000).cast("long"), _epoch())


def epoch_ms_to_local(ts, zone: str) -> Column:
    """Epoch milliseconds to the wall-clock second in ``zone`` (daylight saving included)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_ms_to_second(ts))


def timestamp_to_date(t) -> Column:
    """Drop the time of day."""
    return F.to_date(_col(t))


def day_of_week(t, style: str) -> Column:
    """Day of week as ``monday0`` (Monday = 0), ``sunday0`` (Sunday = 0) or ``name`` ('Mon')."""
    t = _col(t)
    if style == "monday0":
        return F.weekday(t)
    if style == "sunday0":
        return F.dayofweek(t) - 1
    if style == "name":
        return F.date_format(t, "E")
    raise ValueError(f"unknown day-of-week style {style!r}")


def calendar_parts(t, weekday_style: str) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of ``t``, named."""
    t = _col(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        day_of_week(t, weekday_style).alias("weekday"),
    ]
