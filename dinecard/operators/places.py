"""Where meals are eaten: visits per place and period, rankings and the folded mix.

A visit is a distinct (account, date, meal period, place) with a known place.
Everything here starts from the visit table, which is at most one row per swipe
and usually far fewer; windows are partitioned by account (and period) over
places, so a partition holds one account's distinct places, never its swipes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, OTHER_LABEL, ReportConfig
from dinecard.operators.meals import MEAL_KEYS, TOTAL_TYPE
from dinecard.operators.shaping import ACCOUNT, rank_by_measure, sum0


def visits(swipes: DataFrame) -> DataFrame:
    """One row per visit with its swipe count and summed amount.

    Columns: account_id, meal_date, meal, meal_order, location, swipes, total_amount.
    Swipes without a place are left out.
    """
    return (
        swipes.where(F.col("location").isNotNull())
        .groupBy(*MEAL_KEYS, "meal_order", "location")
        .agg(F.count(F.lit(1)).alias("swipes"), sum0("amount").alias("total_amount"))
    )


def location_avg_per_meal(visit_rows: DataFrame) -> DataFrame:
    """In-window spending per visit at each place, largest first.

    The numerator counts meal-window swipes only, unlike the all-hours place totals.
    """
    per_place = visit_rows.groupBy(ACCOUNT, "location").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
    )
    ranked = per_place.withColumn(
        "avg_amount", F.col("total_amount").cast("double") / F.col("visit_count")
    )
    return rank_by_measure(ranked, "avg_amount").select(
        ACCOUNT, "location", "visit_count", "total_amount", "avg_amount", "rank"
    )


def meal_location_matrix(visit_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visit counts as a place x period cross-tab, one column per period, zero-filled.

    Places are rows and the four periods are columns, so the width is fixed
    whatever the number of places.
    """
    counts = [F.count_if(F.col("meal") == F.lit(name)).alias(name) for name in cfg.meal_names]
    return visit_rows.groupBy(ACCOUNT, "location").agg(*counts)


def location_visit_ranking(visit_rows: DataFrame) -> DataFrame:
    """Visits per place over all periods, most visited first (ties by place)."""
    counts = visit_rows.groupBy(ACCOUNT, "location").agg(F.count(F.lit(1)).alias("visit_count"))
    return rank_by_measure(counts, "visit_count")


def meal_location_mix(visit_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per period, places with few visits folded into one ``other`` row.

    In a period with at least ``min_period_visits`` visits, places with fewer
    than ``min_visits`` are merged (possibly all of them); smaller periods stay
    as they are.  ``is_other`` tells the merged row from a real place that
    happens to be called 'other'.
    """
    per_cell = visit_rows.groupBy(ACCOUNT, "meal", "location").agg(F.count(F.lit(1)).alias("n"))
    period = Window.partitionBy(ACCOUNT, "meal")
    flagged = (
        rank_by_measure(per_cell, "n", by=(ACCOUNT, "meal"))
        .withColumn("period_total", F.sum("n").over(period))
        .withColumn("is_other", (F.col("period_total") >= cfg.min_period_visits) & (F.col("n") < cfg.min_visits))
    )
    # Rarely visited places rank last, so the first of them can stand for all of them.
    merged = flagged.withColumn("other_rank", F.min(F.when(F.col("is_other"), F.col("rank"))).over(period)).withColumn(
        "other_count", F.sum(F.when(F.col("is_other"), F.col("n"))).over(period)
    )
    return merged.where(~F.col("is_other") | (F.col("rank") == F.col("other_rank"))).select(
        ACCOUNT,
        "meal",
        F.when(F.col("is_other"), F.lit(OTHER_LABEL)).otherwise(F.col("location")).alias("location"),
        "is_other",
        F.when(F.col("is_other"), F.col("other_count")).otherwise(F.col("n")).alias("visit_count"),
    )


def rank_other_last(mix: DataFrame) -> DataFrame:
    """Number each period's mix by visits, the merged ``other`` row always last."""
    w = Window.partitionBy(ACCOUNT, "meal").orderBy(
        F.asc("is_other"), F.desc("visit_count"), F.asc("location")
    )
    return mix.withColumn("rank", F.row_number().over(w))


def cumulative_visits(ranked_mix: DataFrame) -> DataFrame:
    """Running visit count down each period's ordered mix.

    ``visits_before`` sums the rows ranked above; ``visits_through`` adds the row
    itself, so the last row of a period holds the period's total.
    """
    w = Window.partitionBy(ACCOUNT, "meal").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    through = F.sum("visit_count").over(w)
    return ranked_mix.select(
        ACCOUNT,
        "meal",
        "location",
        "is_other",
        "rank",
        (through - F.col("visit_count")).alias("visits_before"),
        through.alias("visits_through"),
    )
