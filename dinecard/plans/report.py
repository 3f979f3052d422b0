"""The whole yearly report: every result for every account, as one long table or as saved tables.

``annual_report`` cleans the ledger once and stacks the twelve report sections
into one table of display strings (``section, item, metric, value``).  The
sections push different filters into the cleaning plan, so Spark could not share
one de-duplication shuffle between them; the year's clean rows are therefore
stored once under the shared checkpoint folder and every section reads them.

``write_report`` saves each result as its own Parquet table under a fixed name,
replacing the previous run's table of that name.  It first writes the clean
transactions next to the results and reads them back, so the thirteen writes
start from a stored table rather than from the raw ledger's lineage.  Stages that
several results share, such as the meals, are worked out once as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, OTHER_LABEL, ReportConfig
from dinecard.functions.display import amount_text, count_text, month_label, pct_text
from dinecard.operators import extremes, meals, places, spending
from dinecard.plans.report_base import ReportBase
from dinecard.session import run_folder

REPORT_COLUMNS = ["account_id", "section_order", "section", "item_order", "item", "metric", "value"]


def _long(df: DataFrame, order: int, section: str, item: Column, item_order: Column, metrics: dict[str, Column]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics.items()])
    return df.select(
        "account_id",
        F.lit(order).alias("section_order"),
        F.lit(section).alias("section"),
        item_order.cast("int").alias("item_order"),
        item.cast("string").alias("item"),
        F.inline(rows),
    )


def report_sections(base: ReportBase) -> list[DataFrame]:
    """The report's sections in reading order, each already in the long layout."""
    cfg = base.cfg
    totals = base.place_totals
    shares = spending.location_shares(totals, cfg)
    stats = base.period_stats
    c = F.col
    return [
        _long(totals, 1, "location_totals", c("location"), c("rank"), {"total_amount": amount_text(c("total_amount"))}),
        _long(
            shares, 2, "location_shares", c("location"), c("rank"),
            {"total_amount": amount_text(c("total_amount")), "share_pct": pct_text(c("share_pct"))},
        ),
        _long(spending.yearly_total(base.year_rows, cfg), 3, "yearly_total", c("year"), F.lit(0),
              {"total_amount": amount_text(c("total_amount"))}),
        _long(spending.monthly_totals(base.year_rows, cfg), 3, "monthly_totals", month_label(c("month")), c("month"),
              {"total_amount": amount_text(c("total_amount"))}),
        _long(spending.monthly_daily_avg(spending.daily_totals(base.spend)), 4, "monthly_daily_avg", c("year_month"),
              F.lit(0), {"active_days": count_text(c("active_days")), "avg_daily_amount": amount_text(c("avg_daily_amount"))}),
        _long(meals.meal_totals_of(stats), 5, "meal_totals", c("meal"), c("meal_order"),
              {"total_amount": amount_text(c("total_amount"))}),
        _long(meals.meal_counts_of(stats), 6, "meal_counts", c("meal"), c("meal_order"),
              {"meal_count": count_text(c("meal_count"))}),
        _long(meals.meal_avg_of(stats), 7, "meal_avg", c("meal"), c("meal_order"), {"avg_amount": amount_text(c("avg_amount"))}),
        _long(places.location_avg_per_meal(base.visits), 8, "location_avg_per_meal", c("location"), c("rank"),
              {"visit_count": count_text(c("visit_count")), "avg_amount": amount_text(c("avg_amount"))}),
        _long(extremes.yearly_extremes(base.records), 9, "yearly_extremes", c("item"), c("item_order"),
              {"location": c("location"), "amount": c("amount"), "time": c("time")}),
        _long(meals.meal_time_profile_of(stats), 10, "meal_time_profile", c("meal"), c("meal_order"),
              {"first": c("first_label"), "last": c("last_label"), "avg_first": c("avg_first_label")}),
        _long(meals.meal_attendance_of(stats), 11, "meal_attendance", c("meal"), c("meal_order"),
              {"meal_count": count_text(c("meal_count")), "attendance_pct": pct_text(c("attendance_pct"))}),
        _long(places.cumulative_visits(base.mix_ranked), 12, "meal_location_mix",
              F.concat_ws(" / ", c("meal"), c("location")), c("rank"),
              {"visit_count": count_text(c("visits_through") - c("visits_before")), "visits_through": count_text(c("visits_through"))}),
    ]


def annual_report(base: ReportBase) -> DataFrame:
    """Every account's whole yearly report as one long table of labelled display strings.

    The year's clean rows are computed once and stored (see
    :meth:`ReportBase.with_stored_year`); the sections then read that copy.
    """
    sections = report_sections(base.with_stored_year())
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def display_columns(base: ReportBase) -> DataFrame:
    """Place shares with their display strings; a share label under the cut-off is blank unless merged."""
    cfg = base.cfg
    shares = spending.location_shares(spending.location_totals(base.spend), cfg)
    small = F.col("share_pct") < F.lit(float(cfg.min_share_pct))
    label = F.when(small & ~F.col("is_other"), F.lit("")).otherwise(pct_text(F.col("share_pct")))
    return shares.select(
        "account_id",
        F.when(F.col("is_other"), F.lit(OTHER_LABEL)).otherwise(F.col("location")).alias("location"),
        "is_other",
        "rank",
        amount_text(F.col("total_amount")).alias("amount_label"),
        F.coalesce(label, F.lit("")).alias("share_label"),
    )


# Saved tables, by name, in report order.
REPORT_TABLES: dict[str, Callable[[ReportBase], DataFrame]] = {
    "location_totals": lambda b: b.place_totals,
    "location_shares": lambda b: spending.location_shares(b.place_totals, b.cfg),
    "yearly_total": lambda b: spending.yearly_total(b.year_rows, b.cfg),
    "monthly_totals": lambda b: spending.monthly_totals(b.year_rows, b.cfg),
    "monthly_daily_avg": lambda b: spending.monthly_daily_avg(spending.daily_totals(b.spend)),
    "meal_totals": lambda b: meals.meal_totals_of(b.period_stats),
    "meal_counts": lambda b: meals.meal_counts_of(b.period_stats),
    "meal_avg": lambda b: meals.meal_avg_of(b.period_stats),
    "location_avg_per_meal": lambda b: places.location_avg_per_meal(b.visits),
    "yearly_extremes": lambda b: extremes.yearly_extremes(b.records),
    "meal_time_profile": lambda b: meals.meal_time_profile_of(b.period_stats),
    "meal_attendance": lambda b: meals.meal_attendance_of(b.period_stats),
    "meal_location_mix": lambda b: places.meal_location_mix(b.visits, b.cfg),
}


def write_report(spark: SparkSession, tables_dir: str, out_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write every report table under ``out_dir/<name>``, replacing earlier runs; return row counts."""
    out = out_dir.rstrip("/")
    raw_base = ReportBase(spark, tables_dir, cfg)
    raw_base.clean.write.mode("overwrite").parquet(f"{out}/_clean")
    base = ReportBase(spark, tables_dir, cfg, clean=spark.read.parquet(f"{out}/_clean")).with_stored_stages()
    counts = []
    for name, build in REPORT_TABLES.items():
        build(base).write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "name string, row_count long")


def write_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``write_report`` into a fresh folder under the session's shared checkpoint folder."""
    return write_report(spark, tables_dir, run_folder(spark, "report"))
