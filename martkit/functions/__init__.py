"""Column-level helpers shared by the operators."""
from martkit.functions.time import (
    date_year_range,
    duration_seconds,
    epoch_seconds,
    month_label,
    parse_day,
    parse_day_or_time,
    utc_date,
    utc_day_range,
    utc_instant,
    utc_year_range,
)

__all__ = [
    "date_year_range",
    "duration_seconds",
    "epoch_seconds",
    "month_label",
    "parse_day",
    "parse_day_or_time",
    "utc_date",
    "utc_day_range",
    "utc_instant",
    "utc_year_range",
]
