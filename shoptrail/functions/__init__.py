"""Column expressions shared by the analyses: exact rounding, rates and calendar buckets."""

from shoptrail.functions.calendar import event_date, month_label, month_start
from shoptrail.functions.ratios import (
    pct,
    pct_units,
    rounded_mean_units,
    rounded_quotient,
    units_to_double,
)

__all__ = [
    "event_date",
    "month_label",
    "month_start",
    "pct",
    "pct_units",
    "rounded_mean_units",
    "rounded_quotient",
    "units_to_double",
]
