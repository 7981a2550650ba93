"""Column expressions shared by the reports: dates, flags, ratios and text keys."""

from fleetpulse.functions.dates import (
    month_index,
    month_start,
    utc_day,
    utc_hour_start,
    year_start,
    years_crossed,
)
from fleetpulse.functions.flags import flag_as_int, known_count, true_count
from fleetpulse.functions.ratios import exact_ratio, percent, share
from fleetpulse.functions.text import folded_key

__all__ = [
    "exact_ratio",
    "flag_as_int",
    "folded_key",
    "known_count",
    "month_index",
    "month_start",
    "percent",
    "share",
    "true_count",
    "utc_day",
    "utc_hour_start",
    "year_start",
    "years_crossed",
]
