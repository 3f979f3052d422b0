"""Ready-made jobs: each takes a session and a folder of landed tables and returns a DataFrame.

These are the named entry points of the library.  Every job reads the landed
Parquet tables (``card_ledger``, ``card_accounts``, ``card_exports``) under
``tables_dir``.  Report jobs return lazy DataFrames.  The base-table jobs
(clean ledger, cleaning audit, export ingest and rejects) and ``write_report``
write their tables into a new folder under the shared checkpoint folder and
return what they wrote.  Report jobs take the report's settings as ``cfg``.  No job collects data rows to the driver; only bounded
lists (partition sizes of a whole-table rank) travel there.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, ReportConfig
from dinecard.functions.clock import clock_label, clock_minutes, minute_of_day
from dinecard.operators import cleaning, extremes, fleet, meals, places, reconciliation, spending
from dinecard.plans import ingest, report
from dinecard.plans.report_base import ReportBase
from dinecard.session import run_folder
from dinecard.sources import exports, tables


def _base(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> ReportBase:
    return ReportBase(spark, tables_dir, cfg)


# ---- cleaning -------------------------------------------------------------


def clean_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, de-duplicated transactions of every year and event, written as a table.

    The clean table is written to a new folder under the shared checkpoint
    folder (see :func:`dinecard.plans.ingest.write_clean_ledger`) and returned
    as read back.
    """
    return ingest.write_clean_ledger(spark, tables_dir, run_folder(spark, "cleaning"))


def exclude_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ledger rows not recorded at a non-dining place (copies included)."""
    raw = tables.read_ledger(spark, tables_dir).select("row_id", "location")
    return cleaning.exclude_locations(raw)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ledger rows whose time text parses, with the parsed wall-clock time."""
    raw = tables.read_ledger(spark, tables_dir).select("row_id", "txn_time")
    return cleaning.parse_timestamps(raw)


def filter_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_CONFIG.year) -> DataFrame:
    """Clean transactions of one calendar year."""
    return _base(spark, tables_dir, replace(DEFAULT_CONFIG, year=year)).year_rows.select("account_id", "txn_id", "txn_time", "event")


def filter_spending(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The year's purchases."""
    return _base(spark, tables_dir, cfg).spend.select("account_id", "txn_id", "txn_time", "location", "amount")


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: raw rows, merged copies, and transactions dropped or kept, by reason.

    Written next to the clean table it accounts for, by the same pass.
    """
    return ingest.write_cleaning(spark, tables_dir, run_folder(spark, "cleaning"))["audit"]


# ---- columns ---------------------------------------------------------------


def calendar_columns(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Date, year, month and year-month of each clean transaction of the year."""
    rows = _base(spark, tables_dir, cfg).year_rows
    d = F.to_date("txn_time")
    return rows.select(
        "txn_id",
        d.alias("txn_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.substring(d.cast("string"), 1, 7).alias("year_month"),
    )


def clock_columns(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole and fractional minute of day of each clean transaction of the year."""
    rows = _base(spark, tables_dir, cfg).year_rows
    t = F.col("txn_time")
    return rows.select("txn_id", minute_of_day(t).alias("minute_of_day"), clock_minutes(t).alias("clock_minutes"))


def clock_labels(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each meal swipe's clock time as an HH:MM label, rounded half to even."""
    swipes = _base(spark, tables_dir, cfg).swipes
    m = clock_minutes(F.col("txn_time"))
    return swipes.select("txn_id", m.alias("clock_minutes"), clock_label(m).alias("label"))


# ---- spending --------------------------------------------------------------


def location_totals(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spending.location_totals(_base(spark, tables_dir, cfg).spend)


def share_of_total(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spending.share_of_total(location_totals(spark, tables_dir, cfg))


def location_shares(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spending.location_shares(location_totals(spark, tables_dir, cfg), cfg)


def yearly_total(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spending.yearly_total(_base(spark, tables_dir, cfg).year_rows, cfg)


def monthly_totals(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spending.monthly_totals(_base(spark, tables_dir, cfg).year_rows, cfg)


def daily_totals(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spending.daily_totals(_base(spark, tables_dir, cfg).spend)


def monthly_daily_avg(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spending.monthly_daily_avg(daily_totals(spark, tables_dir, cfg))


def yearly_totals_by_year(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spending.yearly_totals_by_year(_base(spark, tables_dir, cfg).clean, cfg)


def top_spenders(spark: SparkSession, tables_dir: str, k: int = 100, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spending.top_spenders(yearly_total(spark, tables_dir, cfg), k)


# ---- meals -----------------------------------------------------------------


def assign_meal_period(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return _base(spark, tables_dir, cfg).swipes


def distinct_meals(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.distinct_meals(_base(spark, tables_dir, cfg).swipes)


def distinct_visits(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.distinct_visits(_base(spark, tables_dir, cfg).swipes)


def meal_first_swipe(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.meal_first_swipe(_base(spark, tables_dir, cfg).meals)


def meal_amounts(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.meal_amounts(_base(spark, tables_dir, cfg).meals)


def meal_time_bounds(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.meal_time_bounds(_base(spark, tables_dir, cfg).meals)


def meal_summary(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return _base(spark, tables_dir, cfg).summary


def meal_totals(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.meal_totals(_base(spark, tables_dir, cfg).meals, cfg)


def meal_counts(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.meal_counts(_base(spark, tables_dir, cfg).meals, cfg)


def meal_avg(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.meal_avg(_base(spark, tables_dir, cfg).meals, cfg)


def meal_time_profile(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.meal_time_profile(_base(spark, tables_dir, cfg).meals, cfg)


def observation_span(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.observation_span(_base(spark, tables_dir, cfg).meals)


def meal_attendance(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return meals.meal_attendance(_base(spark, tables_dir, cfg).meals, cfg)


# ---- yearly records --------------------------------------------------------


def first_meal(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return extremes.pick_record(_base(spark, tables_dir, cfg).records, "first_meal")


def earliest_breakfast(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return extremes.pick_record(_base(spark, tables_dir, cfg).records, "earliest_breakfast")


def latest_night_snack(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return extremes.pick_record(_base(spark, tables_dir, cfg).records, "latest_night_snack")


def priciest_meal(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return extremes.pick_record(_base(spark, tables_dir, cfg).records, "priciest_meal")


def yearly_extremes(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return extremes.yearly_extremes(_base(spark, tables_dir, cfg).records)


# ---- places ----------------------------------------------------------------


def location_avg_per_meal(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return places.location_avg_per_meal(_base(spark, tables_dir, cfg).visits)


def meal_location_matrix(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return places.meal_location_matrix(_base(spark, tables_dir, cfg).visits, cfg)


def location_visit_ranking(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return places.location_visit_ranking(_base(spark, tables_dir, cfg).visits)


def meal_location_mix(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return places.meal_location_mix(_base(spark, tables_dir, cfg).visits, cfg)


def rank_other_last(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return _base(spark, tables_dir, cfg).mix_ranked


def cumulative_visits(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return places.cumulative_visits(_base(spark, tables_dir, cfg).mix_ranked)


# ---- all accounts ----------------------------------------------------------


def spending_by_holder_type(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _base(spark, tables_dir, cfg)
    return fleet.spending_by_holder_type(b.spend, b.accounts)


def unmatched_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _base(spark, tables_dir)
    return fleet.unmatched_accounts(b.raw.select("account_id"), b.accounts)


def location_spending_all(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return fleet.location_spending_all(_base(spark, tables_dir, cfg).spend)


def location_meal_load(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return fleet.location_meal_load(_base(spark, tables_dir, cfg).visits)


def meal_attendance_by_campus(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _base(spark, tables_dir, cfg)
    return fleet.meal_attendance_by_campus(meals.meal_attendance(b.meals, b.cfg), b.accounts)


def meal_avg_by_holder_type(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _base(spark, tables_dir, cfg)
    return fleet.meal_avg_by_holder_type(b.period_stats, b.accounts)


def peer_comparison(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    b = _base(spark, tables_dir, cfg)
    totals = spending.yearly_total(b.year_rows, b.cfg)
    return fleet.peer_comparison(totals, meals.meal_counts_of(b.period_stats), b.accounts, b.cfg)



# ---- statement exports -----------------------------------------------------


def latest_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.latest_export(tables.read_exports(spark, tables_dir))


def decode_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.decode_exports(tables.read_exports(spark, tables_dir))


def detect_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.detect_header(exports.decode_exports(tables.read_exports(spark, tables_dir)))


def read_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_csv_exports(tables.read_exports(spark, tables_dir))


def read_xlsx_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_xlsx_exports(tables.read_exports(spark, tables_dir))


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_exports(tables.read_exports(spark, tables_dir))


def export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export file that yields no records, written as the rejects table."""
    return ingest.write_export_rejects(spark, tables_dir, run_folder(spark, "exports"))


def ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table of each account's chosen export, written with the rejects table."""
    return ingest.write_export_ingest(spark, tables_dir, run_folder(spark, "exports"))["transactions"]


def reconcile_statements(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transactions on which the accounts' statement files and the ledger disagree.

    Only ledger rows of accounts with a statement are cleaned; copies never cross accounts.
    """
    statements = ingest_exports(spark, tables_dir)
    raw = tables.read_ledger(spark, tables_dir).join(statements.select("account_id").distinct(), "account_id", "left_semi")
    return reconciliation.reconcile_statements(statements, cleaning.clean_ledger(raw, cfg))


# ---- whole report ----------------------------------------------------------


def annual_report(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return report.annual_report(_base(spark, tables_dir, cfg))


def display_columns(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return report.display_columns(_base(spark, tables_dir, cfg))


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.write_report_job(spark, tables_dir)
