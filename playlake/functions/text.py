"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(x) -> Column:
    """The empty string becomes NULL; other text is unchanged."""
    return F.nullif(_col(x), F.lit(""))


def full_name(first, last) -> Column:
    """First and last name joined by one space; a missing part stays empty, the space stays."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def state_code(location) -> Column:
    """The text after the last comma of a "City, ST" location, trimmed; NULL without a comma."""
    loc = _col(location)
    return F.when(loc.contains(","), F.trim(F.substring_index(loc, ",", -1)))
