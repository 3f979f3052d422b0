"""Year-end dining reports over campus card transactions, computed with Spark.

The package cleans a raw card ledger (or a landing area of per-account statement
exports) into one typed transaction table and derives every account's yearly
dining report from it: spending by place, month and meal period, cost per meal,
attendance, meal-time habits, where each meal is eaten, and the year's notable
meals.  Every operator is a plain ``DataFrame -> DataFrame`` function keyed by
``account_id``, so one job covers all accounts at once.
"""

from dinecard.config import ReportConfig, DEFAULT_CONFIG

__all__ = ["ReportConfig", "DEFAULT_CONFIG"]
