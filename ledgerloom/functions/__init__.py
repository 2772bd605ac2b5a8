"""Column expressions shared by the models.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from ledgerloom.functions.dates import (
    date_key,
    iso_day_of_week,
    month_start,
    parse_as_of,
    utc_date,
)
from ledgerloom.functions.keys import key_text, surrogate_key, timestamp_text
from ledgerloom.functions.names import normalize_name
from ledgerloom.functions.ratios import safe_ratio

__all__ = [
    "date_key",
    "iso_day_of_week",
    "key_text",
    "month_start",
    "normalize_name",
    "parse_as_of",
    "safe_ratio",
    "surrogate_key",
    "timestamp_text",
    "utc_date",
]
