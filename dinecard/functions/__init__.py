"""Column expressions shared by the operators: parsing, calendar, clock and display."""

from dinecard.functions.parsing import parse_amount, parse_txn_time, strip_outer_space
from dinecard.functions.clock import (
    clock_label,
    clock_minutes,
    clock_seconds,
    meal_order,
    meal_period,
    minute_of_day,
)
from dinecard.functions.display import amount_text, count_text, month_label, pct_text, time_text

__all__ = [
    "parse_amount",
    "parse_txn_time",
    "strip_outer_space",
    "clock_label",
    "clock_minutes",
    "clock_seconds",
    "meal_order",
    "meal_period",
    "minute_of_day",
    "amount_text",
    "count_text",
    "month_label",
    "pct_text",
    "time_text",
]
