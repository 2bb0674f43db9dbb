"""Rounding and text-to-number conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_seconds(x) -> Column:
    """Round a duration to whole seconds, ties away from zero (200.5 -> 201), as a long."""
    return F.round(_col(x), 0).cast("long")


def text_to_double(x) -> Column:
    """Decimal or scientific text to double; blanks and junk give NULL."""
    return _col(x).try_cast("double")


def sci_text_to_long(x) -> Column:
    """Numeric text that may be in scientific notation ('1.73042E+12') to a long.

    The value of the text is taken as written, so precision already lost in the
    file stays lost.
    """
    return _col(x).try_cast("double").try_cast("long")


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns, keeping column order; text that does not parse becomes NULL."""
    return df.select(
        [(F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)) for c in df.columns]
    )
