"""Reports over all accounts at once: by holder type, campus and place, peers, and data checks.

Joins to the account table are plain equi-joins on ``account_id`` after the
ledger side has been reduced to one row per account; both sides then grow with
the number of accounts, not with the ledger, and adaptive execution picks a
broadcast only when the measured size of a side allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, ReportConfig
from dinecard.operators.shaping import ACCOUNT, global_rank, sum0

GRAND_TOTAL_TYPE = "decimal(38,2)"
VALUE_TYPE = "decimal(28,2)"


def spending_by_holder_type(spend: DataFrame, accounts: DataFrame) -> DataFrame:
    """The year's spending by card holder type; unknown accounts form the NULL group."""
    per_account = spend.groupBy(ACCOUNT).agg(sum0("amount").alias("spent"))
    joined = per_account.join(accounts.select(ACCOUNT, "holder_type"), ACCOUNT, "left")
    out = joined.groupBy("holder_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("spent").cast(GRAND_TOTAL_TYPE).alias("total_amount"),
    )
    return out.withColumn("avg_per_account", F.col("total_amount").cast("double") / F.col("accounts"))


def unmatched_accounts(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger accounts missing from the account table, with their raw row counts."""
    counts = raw.groupBy(ACCOUNT).agg(F.count(F.lit(1)).alias("ledger_rows"))
    return counts.join(accounts.select(ACCOUNT), ACCOUNT, "left_anti")


def location_spending_all(spend: DataFrame) -> DataFrame:
    """The year's spending per place over all accounts, largest first.

    The rank is numbered over the whole table without gathering it in one task
    (see :func:`dinecard.operators.shaping.global_rank`).
    """
    per_place = (
        spend.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            sum0("amount").cast(GRAND_TOTAL_TYPE).alias("total_amount"),
            F.count(F.lit(1)).alias("spending_rows"),
            F.count_distinct(ACCOUNT).alias("accounts"),
        )
    )
    return global_rank(per_place, [F.desc("total_amount"), F.asc("location")])


def location_meal_load(visit_rows: DataFrame) -> DataFrame:
    """Swipes, visits, accounts and spending per place, meal period and month.

    Built from the visit table, so a visit is already one row and only the
    account count needs a distinct.
    """
    return visit_rows.groupBy("location", "meal", F.month("meal_date").alias("month")).agg(
        F.sum("swipes").alias("swipes"),
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(ACCOUNT).alias("accounts"),
        F.sum("total_amount").cast(GRAND_TOTAL_TYPE).alias("total_amount"),
    )


def meal_attendance_by_campus(attendance: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mean attendance per campus and meal period; unknown campus forms the NULL group."""
    joined = attendance.join(accounts.select(ACCOUNT, "campus"), ACCOUNT, "left")
    return joined.groupBy("campus", "meal").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("meal_count").alias("meals"),
        F.avg("attendance_pct").alias("avg_attendance_pct"),
    )


def meal_avg_by_holder_type(period_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """What a meal costs each holder type, by meal period, for pricing meal plans.

    The plain mean over accounts of their own cost per meal, so frequent eaters
    don't weigh more.  An account without meals in a period has no price there.
    """
    eaten = period_stats.where("meal_count > 0").join(accounts.select(ACCOUNT, "holder_type"), ACCOUNT, "left")
    return eaten.groupBy("holder_type", "meal", "meal_order").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("meal_count").alias("meals"),
        F.avg(F.col("total_amount").cast("double") / F.col("meal_count")).alias("avg_amount"),
    )


def peer_comparison(
    totals: DataFrame, meal_counts: DataFrame, accounts: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The share of an account's peers, those of its holder type, that it outspent and out-ate per meal period.

    A holder type can have a large part of all accounts, so its values are not
    ranked in one window: one numbering of the whole table tells how many rows
    of the same type and measure come before the first one of equal value.
    """
    spent = totals.select(ACCOUNT, F.lit("spending").alias("measure"), F.col("total_amount").cast(VALUE_TYPE).alias("value"))
    periods = totals.select(ACCOUNT, F.explode(F.array(*map(F.lit, cfg.meal_names))).alias("measure"))
    eaten = periods.join(meal_counts.withColumnRenamed("meal", "measure"), [ACCOUNT, "measure"], "left").select(
        ACCOUNT, "measure", F.coalesce("meal_count", F.lit(0)).cast(VALUE_TYPE).alias("value")
    )
    rows = spent.unionByName(eaten).join(accounts.select(ACCOUNT, "holder_type"), ACCOUNT, "left")
    placed = global_rank(rows, [F.asc(c) for c in ("measure", "holder_type", "value", ACCOUNT)], "place")

    ties = placed.groupBy("measure", "holder_type", "value").agg(F.min("place").alias("first")).alias("t")
    groups = placed.groupBy("measure", "holder_type").agg(
        F.min("place").alias("start"), (F.count(F.lit(1)) - 1).alias("peers")
    )

    def same(a: str, b: str, *names: str) -> list[Column]:
        return [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names]

    group = ("measure", "holder_type")
    return (
        placed.alias("p")
        .join(ties, same("p", "t", *group, "value"))
        .join(groups.alias("g"), same("p", "g", *group))
        .select(
            f"p.{ACCOUNT}", "p.measure", "p.holder_type", "p.value", "peers",
            F.when(F.col("peers") > 0, (F.col("first") - F.col("start")) * 100.0 / F.col("peers")).alias("ahead_pct"),
        )
    )
