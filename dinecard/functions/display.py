"""Display strings of the report: amounts, counts, percentages, times, months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_text(amount: Column) -> Column:
    """A decimal amount with exactly two places, e.g. '6.00' or '-3.50'."""
    return amount.cast("decimal(38,2)").cast("string")


def count_text(n: Column) -> Column:
    """A count as plain digits."""
    return n.cast("long").cast("string")


def pct_text(pct: Column) -> Column:
    """A percentage with one decimal place and a percent sign, e.g. '74.1%'.

    Rounding is half-up on the decimal value of the double.
    """
    return F.when(
        pct.isNotNull(),
        F.concat(F.round(pct.cast("decimal(38,10)"), 1).cast("decimal(38,1)").cast("string"), F.lit("%")),
    )


def time_text(ts: Column) -> Column:
    """A wall-clock timestamp as 'yyyy-MM-dd HH:mm:ss', without any zone shift."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def month_label(month: Column) -> Column:
    """A calendar month number as a two-digit label such as '03'."""
    return F.lpad(month.cast("string"), 2, "0")
