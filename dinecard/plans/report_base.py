"""The chain of intermediate tables that every yearly report reads.

``ReportBase`` builds each stage lazily from the one before, as DataFrames:
raw ledger -> clean transactions -> the year's rows -> spending -> swipes ->
meals / visits.  Nothing is computed until an action runs; a whole-report job
can ``persist`` or checkpoint the stages it shares (see :mod:`dinecard.plans.report`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.config import DEFAULT_CONFIG, ReportConfig
from dinecard.operators import cleaning, extremes, meals, places, spending
from dinecard.session import stored
from dinecard.sources import tables


class ReportBase:
    """Shared stages of the yearly report over one folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                 clean: DataFrame | None = None, year_rows: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.cfg = cfg
        if clean is not None:
            self.__dict__["clean"] = clean
        if year_rows is not None:
            self.__dict__["year_rows"] = year_rows

    @classmethod
    def from_clean_years(cls, clean: DataFrame, tables_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> "ReportBase":
        """A base over the table of :func:`dinecard.plans.ingest.write_clean_years`; it reads the report year's folder only."""
        return cls(clean.sparkSession, tables_dir, cfg, year_rows=clean.where(F.col("txn_year") == cfg.year).drop("txn_year"))

    def with_stored_year(self) -> "ReportBase":
        """A base whose year rows are cleaned once and kept under the shared checkpoint folder.

        Every report section starts from the year's clean rows; reading a stored
        copy replaces one scan and de-duplication shuffle of the raw ledger per
        section with a single one.
        """
        return ReportBase(self.spark, self.tables_dir, self.cfg, year_rows=stored(self.year_rows)).with_stored_stages()

    def with_stored_stages(self) -> "ReportBase":
        """A base over the same year rows whose stages that feed several results are each worked out once.

        These are the meals, the visits, the per-period meal measures and the place totals.
        """
        base = ReportBase(self.spark, self.tables_dir, self.cfg, year_rows=self.year_rows)
        for stage in ("meals", "visits", "period_stats", "place_totals"):
            base.__dict__[stage] = stored(getattr(base, stage))
        return base

    @cached_property
    def raw(self) -> DataFrame:
        return tables.read_ledger(self.spark, self.tables_dir)

    @cached_property
    def accounts(self) -> DataFrame:
        return tables.read_accounts(self.spark, self.tables_dir)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_ledger(self.raw, self.cfg)

    @cached_property
    def year_rows(self) -> DataFrame:
        if "clean" in self.__dict__:
            return cleaning.filter_year(self.clean, self.cfg.year)
        # Time text is part of what makes a transaction, so rows that the report
        # can't use are dropped before copies are merged, not after.
        raw = self.raw.where(F.contains("txn_time", F.lit(f"{self.cfg.year:04d}")))
        return cleaning.filter_year(cleaning.clean_ledger(raw, self.cfg), self.cfg.year)

    @cached_property
    def spend(self) -> DataFrame:
        return cleaning.filter_spending(self.year_rows, self.cfg)

    @cached_property
    def place_totals(self) -> DataFrame:
        return spending.location_totals(self.spend)

    @cached_property
    def swipes(self) -> DataFrame:
        return meals.assign_meal_period(self.spend, self.cfg)

    @cached_property
    def meals(self) -> DataFrame:
        return meals.meals(self.swipes)

    @cached_property
    def period_stats(self) -> DataFrame:
        return meals.meal_period_stats(self.meals, self.cfg)

    @cached_property
    def summary(self) -> DataFrame:
        return meals.meal_summary(self.meals)

    @cached_property
    def records(self) -> DataFrame:
        return extremes.yearly_records(self.summary, self.cfg)

    @cached_property
    def visits(self) -> DataFrame:
        return places.visits(self.swipes)

    @cached_property
    def mix_ranked(self) -> DataFrame:
        return places.rank_other_last(places.meal_location_mix(self.visits, self.cfg))
