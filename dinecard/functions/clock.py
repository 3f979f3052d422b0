"""Clock-of-day expressions: minute of day, meal period and HH:MM labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, ReportConfig


def minute_of_day(ts: Column) -> Column:
    """Whole minute of day, hour * 60 + minute."""
    return F.hour(ts) * 60 + F.minute(ts)


def clock_seconds(ts: Column) -> Column:
    """Second of day as an integer; sub-seconds are ignored."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def clock_minutes(ts: Column) -> Column:
    """Fractional minute of day, hour * 60 + minute + second / 60, as a double."""
    return clock_seconds(ts).cast("double") / 60.0


def meal_period(ts: Column, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Meal period name of a time, NULL outside the left-closed meal windows."""
    m = minute_of_day(ts)
    expr = None
    for name, lo, hi in cfg.meal_windows:
        cond = (m >= lo) & (m < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def meal_order(meal: Column, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Position 1..4 of a meal period in report order."""
    expr = None
    for i, name in enumerate(cfg.meal_names, start=1):
        cond = meal == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def clock_label(minutes: Column) -> Column:
    """``HH:MM`` label of fractional minutes, rounded half to even, clamped at 0.

    There is no wrap at 24 hours; NULL stays NULL.
    """
    m = F.greatest(F.bround(minutes, 0), F.lit(0.0)).cast("long")
    return F.when(
        minutes.isNotNull(),
        F.format_string("%02d:%02d", (m / 60).cast("long"), m % 60),
    )
