"""Column expressions shared by the models and reports."""

from emporium.functions.expressions import (
    NULL_KEY_TOKEN,
    haversine_km,
    non_null_count,
    surrogate_key,
    utc_date,
    whole_days,
    whole_hours,
    year_month,
)

__all__ = [
    "NULL_KEY_TOKEN",
    "haversine_km",
    "non_null_count",
    "surrogate_key",
    "utc_date",
    "whole_days",
    "whole_hours",
    "year_month",
]
