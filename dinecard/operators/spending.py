"""Spending reports: by place, share of total, year, month and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, OTHER_LABEL, ReportConfig
from dinecard.operators.cleaning import is_spending
from dinecard.operators.shaping import ACCOUNT, per_member, rank_by_measure, sum0

TOTAL_TYPE = "decimal(28,2)"


def location_totals(spend: DataFrame) -> DataFrame:
    """Each account's spending per place (NULL places left out), ranked largest first.

    Columns: account_id, location, total_amount decimal(28,2), rank.
    """
    totals = (
        spend.where(F.col("location").isNotNull())
        .groupBy(ACCOUNT, "location")
        .agg(sum0("amount").cast(TOTAL_TYPE).alias("total_amount"))
    )
    return rank_by_measure(totals, "total_amount")


def share_of_total(totals: DataFrame) -> DataFrame:
    """Each place's percentage of the account's located spending; NULL when that is not positive."""
    t = F.sum("total_amount").over(Window.partitionBy(ACCOUNT))
    return totals.select(
        ACCOUNT,
        "location",
        "total_amount",
        F.when(t > 0, F.col("total_amount").cast("double") / t.cast("double") * 100.0).alias("share_pct"),
    )


def location_shares(totals: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Places under ``min_share_pct`` percent merged into one last ``other`` row.

    The test is exact in decimals: ``amount * 100 < min_pct * T``, so exactly the
    threshold is kept.  Nothing is merged when ``T <= 0``; then share is NULL.
    """
    w = Window.partitionBy(ACCOUNT)
    flagged = (
        rank_by_measure(totals.select(ACCOUNT, "location", "total_amount"), "total_amount")
        .withColumn("T", F.sum("total_amount").over(w).cast("decimal(30,2)"))
        .withColumn(
            "is_other",
            (F.col("T") > 0) & (F.col("total_amount") * F.lit(100) < F.col("T") * F.lit(cfg.min_share_pct)),
        )
    )
    # Small places are the last ones of the ranking, so the first of them can stand for all
    # of them: its rank is the merged row's, and nothing is grouped or sorted again.
    merged = (
        flagged.withColumn("other_rank", F.min(F.when(F.col("is_other"), F.col("rank"))).over(w))
        .withColumn("other_amount", F.sum(F.when(F.col("is_other"), F.col("total_amount"))).over(w))
        .where(~F.col("is_other") | (F.col("rank") == F.col("other_rank")))
        .withColumn(
            "total_amount",
            F.when(F.col("is_other"), F.col("other_amount")).otherwise(F.col("total_amount")).cast(TOTAL_TYPE),
        )
    )
    return merged.select(
        ACCOUNT,
        F.when(F.col("is_other"), F.lit(OTHER_LABEL)).otherwise(F.col("location")).alias("location"),
        "is_other",
        "total_amount",
        F.when(F.col("T") > 0, F.col("total_amount").cast("double") / F.col("T").cast("double") * 100.0).alias(
            "share_pct"
        ),
        "rank",
    )


def yearly_total(year_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each account's spending in the year, over every place and hour.

    Accounts with any transaction that year appear, with 0 when none is spending.
    """
    amount = F.when(is_spending(F.col("event"), cfg), F.col("amount"))
    return year_rows.groupBy(ACCOUNT).agg(
        F.lit(cfg.year).alias("year"), sum0(amount).cast(TOTAL_TYPE).alias("total_amount")
    )


def monthly_totals(year_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Twelve rows per account, month 1..12, zero for months without spending."""
    rows = year_rows.select(
        ACCOUNT,
        F.month("txn_time").alias("month"),
        F.when(is_spending(F.col("event"), cfg), F.col("amount")).alias("amount"),
    )
    out = per_member(
        rows.withColumn("month", F.col("month").cast("string")),
        [ACCOUNT],
        "month",
        [str(m) for m in range(1, 13)],
        {"total_amount": lambda cond: sum0(F.when(cond, F.col("amount"))).cast(TOTAL_TYPE)},
    )
    return out.select(ACCOUNT, F.col("month").cast("int").alias("month"), "total_amount")


def daily_totals(spend: DataFrame) -> DataFrame:
    """Spending per account and wall-clock date that has any purchase."""
    return spend.groupBy(ACCOUNT, F.to_date("txn_time").alias("txn_date")).agg(
        sum0("amount").cast(TOTAL_TYPE).alias("total_amount")
    )


def monthly_daily_avg(daily: DataFrame) -> DataFrame:
    """Mean daily spending per month over the days with spending, not calendar days."""
    return daily.groupBy(ACCOUNT, F.substring(F.col("txn_date").cast("string"), 1, 7).alias("year_month")).agg(
        F.count(F.lit(1)).alias("active_days"),
        (F.sum("total_amount").cast("double") / F.count(F.lit(1))).alias("avg_daily_amount"),
    )


def yearly_totals_by_year(clean: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The yearly total for every calendar year present, in one pass."""
    amount = F.when(is_spending(F.col("event"), cfg), F.col("amount"))
    return clean.groupBy(ACCOUNT, F.year("txn_time").alias("year")).agg(
        sum0(amount).cast(TOTAL_TYPE).alias("total_amount")
    )


def top_spenders(totals: DataFrame, k: int = 100) -> DataFrame:
    """The k accounts with the largest yearly total, ties by smaller account id.

    ``orderBy().limit(k)`` plans as a per-partition top-k and a k-row merge, so no
    task ever sorts the whole table; the rank is numbered over those k rows only.
    """
    top = totals.orderBy(F.desc("total_amount"), F.asc(ACCOUNT)).limit(k)
    w = Window.orderBy(F.desc("total_amount"), F.asc(ACCOUNT))
    return top.select(ACCOUNT, "total_amount", F.row_number().over(w).alias("rank"))
