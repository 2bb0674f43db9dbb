"""Scalar column functions: time conversion, calendar parts, rounding, casting, names."""

from playlake.functions.time import (
    EPOCH,
    calendar_parts,
    day_of_week,
    epoch_ms_to_local,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    timestamp_to_date,
)
from playlake.functions.numeric import cast_columns, round_seconds, sci_text_to_long, text_to_double
from playlake.functions.text import empty_to_null, full_name, state_code

__all__ = [
    "EPOCH",
    "calendar_parts",
    "cast_columns",
    "day_of_week",
    "empty_to_null",
    "epoch_ms_to_local",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "full_name",
    "round_seconds",
    "sci_text_to_long",
    "state_code",
    "text_to_double",
    "timestamp_to_date",
]
