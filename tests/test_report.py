"""The whole report, its display strings and its saved tables, on the hand-made ledger and the small tables."""

from __future__ import annotations

import functools
import os
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from dinecard.operators import cleaning, meals
from dinecard.plans import report
from dinecard.plans.report_base import ReportBase
from ledger_rows import ledger


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def base(spark):
    return ReportBase(spark, "unused", clean=cleaning.clean_ledger(ledger(spark)))


def test_report_from_stored_stages_equals_the_lazy_sections(base):
    lazy = functools.reduce(DataFrame.unionByName, report.report_sections(base))
    assert rows(report.annual_report(base)) == rows(lazy)


def test_report_values_read_as_worked_out_by_hand(base):
    rep = {(r.account_id, r.section, r.item, r.metric): r.value for r in report.annual_report(base).collect()}
    assert rep[(1, "yearly_total", "2025", "total_amount")] == "49.30"
    assert rep[(1, "monthly_totals", "03", "total_amount")] == "49.30"
    assert rep[(1, "monthly_totals", "04", "total_amount")] == "0.00"
    assert rep[(1, "location_totals", "C餐厅", "total_amount")] == "15.00"
    # Account 5: 2.99 of 99.99 is under 3 percent, so it is merged into 'other'.
    assert rep[(5, "location_shares", "other", "share_pct")] == "3.0%"
    assert rep[(5, "location_shares", "P", "share_pct")] == "97.0%"
    # Account 2 only tops up: a yearly total of zero, and no meal sections at all.
    assert rep[(2, "yearly_total", "2025", "total_amount")] == "0.00"
    assert not any(k[0] == 2 and k[1].startswith("meal") for k in rep)


def test_display_strings_of_the_shares(base):
    shown = {(r.account_id, r.location): (r.amount_label, r.share_label) for r in report.display_columns(base).collect()}
    assert shown[(5, "other")] == ("2.99", "3.0%")
    assert shown[(5, "P")] == ("97.00", "97.0%")
    assert shown[(4, "Q")] == ("3.00", "3.0%")


def test_saved_tables_replace_the_previous_run(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    first = {r.name: r.row_count for r in report.write_report(spark, src, scratch_dir).collect()}
    assert list(first) == list(report.REPORT_TABLES)
    lazy = ReportBase(spark, src)
    assert first == {name: build(lazy).count() for name, build in report.REPORT_TABLES.items()}
    again = {r.name: r.row_count for r in report.write_report(spark, src, scratch_dir).collect()}
    assert again == first
    assert set(report.REPORT_TABLES) <= set(os.listdir(scratch_dir))


def test_place_of_a_meal_is_that_of_its_first_located_swipe(spark):
    # Made-up swipes of one lunch: the first has no place, two share a second.
    times = [("12:00:00", 9, None), ("12:00:05", 8, "C"), ("12:00:05", 3, "D"), ("12:01:00", 1, "C"), ("12:02:00", 2, "A")]
    swipes = spark.createDataFrame([(1, n, f"2025-03-01 {t}", "lunch", 2, place, "1.50") for t, n, place in times], "account_id long, txn_id long, time string, meal string, meal_order int, location string, amount string")
    swipes = swipes.selectExpr("*", "cast(time as timestamp_ntz) txn_time", "to_date(time) meal_date").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    meal = meals.meals(swipes).first()
    assert (meal.first_location, str(meal.first_time), meal.swipe_count, str(meal.total_amount)) == ("D", "2025-03-01 12:00:00", 5, "7.50")


def test_saved_report_works_out_shared_stages_once(spark, scratch_dir, monkeypatch, capsys):
    ledger(spark).write.parquet(f"{scratch_dir}/card_ledger.parquet")
    used = []
    monkeypatch.setattr(report, "REPORT_TABLES", {"meals": lambda b: used.append(b) or b.meals})
    report.write_report(spark, scratch_dir, f"{scratch_dir}/out")
    for stage in ("meals", "visits", "period_stats", "place_totals"):
        getattr(used[0], stage).explain()
    assert "Aggregate" not in capsys.readouterr().out
