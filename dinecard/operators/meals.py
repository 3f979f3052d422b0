"""Meal reports: purchases binned into meal periods, collapsed to meals and visits.

A *swipe* is a purchase inside one of the four meal windows.  A *meal* is a
distinct (account, date, period); a *visit* a distinct (account, date, period,
place).  Two swipes at two canteens during one lunch are one meal and two visits.

Every per-account statistic here is computed from the meal table, which holds at
most four rows per account and day.  The first aggregation (swipes to meals) is
keyed on (account, date, period) and combines map-side, so even a shared card
that carries a large part of all rows leaves one partial row per map task and
meal in the exchange; the second one (meals to accounts) sees at most 1,464 rows
per account and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, UNKNOWN_LABEL, ReportConfig
from dinecard.functions.clock import clock_label, clock_seconds, meal_order, meal_period
from dinecard.operators.shaping import ACCOUNT, per_member, sum0

TOTAL_TYPE = "decimal(28,2)"
MEAL_KEYS = [ACCOUNT, "meal_date", "meal"]
SWIPE_COLUMNS = [ACCOUNT, "txn_id", "txn_time", "meal_date", "meal", "meal_order", "location", "amount"]


def assign_meal_period(spend: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label each purchase with its meal period and drop purchases outside the windows.

    Windows are left-closed on the whole minute of day, so 06:30:00 is breakfast
    and 22:30:00 is outside.  Adds ``meal_date`` (wall-clock date), ``meal`` and
    ``meal_order`` (1..4 in report order).
    """
    period = meal_period(F.col("txn_time"), cfg)
    return (
        spend.withColumn("meal", period)
        .where(F.col("meal").isNotNull())
        .select(
            ACCOUNT,
            "txn_id",
            "txn_time",
            F.to_date("txn_time").alias("meal_date"),
            "meal",
            meal_order(F.col("meal"), cfg).alias("meal_order"),
            "location",
            "amount",
        )
    )


def distinct_meals(swipes: DataFrame) -> DataFrame:
    """One row per account, date and meal period."""
    return swipes.select(*MEAL_KEYS).distinct()


def distinct_visits(swipes: DataFrame) -> DataFrame:
    """One row per account, date, meal period and place; a NULL place is one value."""
    return swipes.select(*MEAL_KEYS, "location").distinct()


def meals(swipes: DataFrame) -> DataFrame:
    """One row per meal with everything the meal reports need.

    Columns: account_id, meal_date, meal, meal_order, first_time, last_time,
    first_location (of the earliest swipe that has a place, ties by txn_id; it
    may come from a later swipe than ``first_time``), total_amount (NULL amounts
    add nothing), swipe_count.
    """
    located = F.when(
        F.col("location").isNotNull(), F.struct("txn_time", "txn_id", "location")
    )
    return swipes.groupBy(*MEAL_KEYS, "meal_order").agg(
        F.min("txn_time").alias("first_time"),
        F.max("txn_time").alias("last_time"),
        F.min(located)["location"].alias("first_location"),
        sum0("amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.count(F.lit(1)).alias("swipe_count"),
    )


def meal_first_swipe(meal_rows: DataFrame) -> DataFrame:
    """Each meal's earliest swipe time and the place of its earliest located swipe."""
    return meal_rows.select(*MEAL_KEYS, "first_time", "first_location")


def meal_amounts(meal_rows: DataFrame) -> DataFrame:
    """Each meal's cost over all its swipes and places."""
    return meal_rows.select(*MEAL_KEYS, "total_amount")


def meal_time_bounds(meal_rows: DataFrame) -> DataFrame:
    """First and last swipe of every meal."""
    return meal_rows.select(*MEAL_KEYS, "first_time", "last_time")


def meal_summary(meal_rows: DataFrame) -> DataFrame:
    """One row per meal: start, place ('unknown' when none), cost and start clock minutes."""
    return meal_rows.select(
        *MEAL_KEYS,
        "first_time",
        F.coalesce("first_location", F.lit(UNKNOWN_LABEL)).alias("first_location"),
        "total_amount",
        (clock_seconds(F.col("first_time")).cast("double") / 60.0).alias("clock_minutes"),
    )


def _per_meal_period(meal_rows: DataFrame, measures: dict, cfg: ReportConfig) -> DataFrame:
    return per_member(meal_rows, [ACCOUNT], "meal", cfg.meal_names, measures, order_name="meal_order")


def meal_period_stats(meal_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every per-period measure of the meal reports, in one aggregation of the meal table.

    Four rows per account with a meal, one per period: total_amount (zero
    without meals), meal_count, the first start and last end as seconds of the
    day and the mean start (NULL without meals), and the account's first and
    last meal date.  The period reports below are projections of this table,
    so a report that needs several of them shuffles the meals once.  Starts and
    ends are whole seconds, so the minimum, maximum and the sum behind the mean
    are exact whatever the order of the rows.
    """
    start = clock_seconds(F.col("first_time"))
    end = clock_seconds(F.col("last_time"))
    return _per_meal_period(
        meal_rows,
        {
            "total_amount": lambda c: sum0(F.when(c, F.col("total_amount"))).cast(TOTAL_TYPE),
            "meal_count": lambda c: F.count_if(c),
            "first_second": lambda c: F.min(F.when(c, start)),
            "last_second": lambda c: F.max(F.when(c, end)),
            "avg_first_second": lambda c: F.avg(F.when(c, start)),
            "first_date": lambda c: F.min("meal_date"),
            "last_date": lambda c: F.max("meal_date"),
        },
        cfg,
    )


def meal_totals(meal_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spending per meal period, four rows per account with a swipe, zero-filled."""
    return meal_totals_of(meal_period_stats(meal_rows, cfg))


def meal_totals_of(stats: DataFrame) -> DataFrame:
    return stats.select(ACCOUNT, "meal", "meal_order", "total_amount")


def meal_counts(meal_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Meals (not swipes) per period, four rows per account with a swipe, zero-filled.

    Needs only the meal keys (account, date, period), so it also counts meals
    recorded without their amounts and times.
    """
    return _per_meal_period(meal_rows, {"meal_count": lambda c: F.count_if(c)}, cfg)


def meal_counts_of(stats: DataFrame) -> DataFrame:
    return stats.select(ACCOUNT, "meal", "meal_order", "meal_count")


def meal_avg(meal_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cost per meal by period: period total / meal count, or 0 without meals."""
    return meal_avg_of(meal_period_stats(meal_rows, cfg))


def meal_avg_of(stats: DataFrame) -> DataFrame:
    n = F.col("meal_count")
    avg = F.when(n > 0, F.col("total_amount").cast("double") / n).otherwise(F.lit(0.0))
    return stats.select(ACCOUNT, "meal", "meal_order", avg.alias("avg_amount"))


def _seconds_to_minutes(c: Column) -> Column:
    return c.cast("double") / 60.0


def meal_time_profile(meal_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per period: earliest start, latest end and mean start, as clock minutes and labels.

    Four rows per account with a swipe; a period without meals has NULLs, not 0.
    """
    return meal_time_profile_of(meal_period_stats(meal_rows, cfg))


def meal_time_profile_of(stats: DataFrame) -> DataFrame:
    first = _seconds_to_minutes(F.col("first_second"))
    last = _seconds_to_minutes(F.col("last_second"))
    avg_first = _seconds_to_minutes(F.col("avg_first_second"))
    return stats.select(
        ACCOUNT,
        "meal",
        "meal_order",
        first.alias("first_minute"),
        last.alias("last_minute"),
        avg_first.alias("avg_first_minute"),
        clock_label(first).alias("first_label"),
        clock_label(last).alias("last_label"),
        clock_label(avg_first).alias("avg_first_label"),
    )


def observation_span(meal_rows: DataFrame) -> DataFrame:
    """Days from the first to the last meal date, inclusive."""
    return (
        meal_rows.groupBy(ACCOUNT)
        .agg(F.min("meal_date").alias("first_date"), F.max("meal_date").alias("last_date"))
        .withColumn("span_days", F.datediff("last_date", "first_date") + 1)
    )


def meal_attendance(meal_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Meals per period as a percentage of the days in the observed span.

    All four periods share the denominator, which counts idle days too.
    """
    return meal_attendance_of(meal_period_stats(meal_rows, cfg))


def meal_attendance_of(stats: DataFrame) -> DataFrame:
    span = F.datediff("last_date", "first_date") + 1
    return stats.select(
        ACCOUNT,
        "meal",
        "meal_order",
        "meal_count",
        span.alias("span_days"),
        (F.col("meal_count").cast("double") / span * 100.0).alias("attendance_pct"),
    )
