"""Column expressions for the trip model. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from tripmart.functions.fingerprint import business_key, row_fingerprint, trip_md5
from tripmart.functions.points import POINT_PATTERN, grid_cell, number_value, point_text_parts
from tripmart.functions.text import member_name, name_too_long, null_tokens_to_null
from tripmart.functions.times import (
    DATETIME_SHAPE,
    hour_start_utc,
    hours_between,
    parse_datetime,
    utc_date,
    wall_clock_epoch_seconds,
)

__all__ = [
    "DATETIME_SHAPE",
    "POINT_PATTERN",
    "business_key",
    "grid_cell",
    "hour_start_utc",
    "hours_between",
    "member_name",
    "name_too_long",
    "null_tokens_to_null",
    "number_value",
    "parse_datetime",
    "point_text_parts",
    "row_fingerprint",
    "trip_md5",
    "utc_date",
    "wall_clock_epoch_seconds",
]
