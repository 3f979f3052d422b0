"""The report rules on a hand-made ledger, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dinecard.operators import cleaning, extremes, meals, places, spending
from dinecard.plans import jobs
from dinecard.plans.report_base import ReportBase
from ledger_rows import ledger


@pytest.fixture(scope="module")
def base(spark):
    return ReportBase(spark, "unused", clean=cleaning.clean_ledger(ledger(spark)))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_clean_merges_copies_and_drops_bad_rows(spark, base):
    rows = by_key(base.clean.where("account_id = 1"), "txn_id")
    assert set(rows) == {1, 3, 4, 5, 6, 7, 8, 9, 11, 12, 14}
    assert rows[5]["txn_time"] == dt.datetime(2025, 3, 3, 12, 30)
    assert rows[14]["amount"] is None
    assert rows[6]["amount"] == Decimal("7.00")


def test_cleaning_audit_adds_up(spark):
    audit = by_key(cleaning.cleaning_audit(cleaning.ledger_transactions(ledger(spark))), "account_id")
    a = audit[1]
    assert (a["raw_rows"], a["copies"], a["bad_time"], a["excluded"], a["kept"]) == (14, 1, 1, 1, 11)


def test_yearly_and_monthly_totals(base):
    yearly = by_key(spending.yearly_total(base.year_rows), "account_id")
    assert yearly[1]["total_amount"] == Decimal("49.30")
    assert yearly[2]["total_amount"] == Decimal("0.00")
    monthly = spending.monthly_totals(base.year_rows).where("account_id = 2").collect()
    assert len(monthly) == 12 and all(r["total_amount"] == 0 for r in monthly)


def test_location_totals_leave_out_unlocated_spending(base):
    totals = by_key(spending.location_totals(base.spend).where("account_id = 1"), "location")
    assert {k: (v["total_amount"], v["rank"]) for k, v in totals.items()} == {
        "C餐厅": (Decimal("15.00"), 1),
        "B餐厅": (Decimal("12.30"), 2),
        "A餐厅": (Decimal("12.00"), 3),
    }


def test_share_merging_keeps_exactly_three_percent(base):
    shares = spending.location_shares(spending.location_totals(base.spend))
    four = by_key(shares.where("account_id = 4"), "location")
    assert set(four) == {"P", "Q"} and not four["Q"]["is_other"]
    five = by_key(shares.where("account_id = 5"), "location", "is_other")
    assert set(five) == {("P", False), ("other", True)}
    assert five[("other", True)]["rank"] == 2


def test_small_places_are_merged_without_grouping_again(spark):
    # Each further grouping would hold all places of a task in memory once more.
    totals = spark.createDataFrame([(1, p, a) for p, a in [("A", 98), ("B", 1), ("C", 1)]], "account_id long, location string, total_amount long")
    totals = totals.withColumn("total_amount", F.col("total_amount").cast(spending.TOTAL_TYPE))
    shares = spending.location_shares(totals)
    assert [tuple(r) for r in shares.select("location", "total_amount", "rank").orderBy("rank").collect()] == [("A", 98, 1), ("other", 2, 2)]
    assert "Aggregate" not in shares._jdf.queryExecution().optimizedPlan().toString()
    assert shares._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_meal_windows_are_left_closed(base):
    swipes = by_key(base.swipes.where("account_id = 1"), "txn_id")
    assert {k: v["meal"] for k, v in swipes.items()} == {
        1: "breakfast", 4: "lunch", 5: "lunch", 6: "night_snack", 8: "breakfast", 14: "dinner",
    }


def test_meal_first_location_may_come_from_a_later_swipe(base):
    lunch = by_key(base.meals.where("account_id = 1"), "meal")["lunch"]
    assert lunch["first_time"] == dt.datetime(2025, 3, 3, 12, 0)
    assert lunch["first_location"] == "B餐厅"
    assert lunch["total_amount"] == Decimal("22.30")


def test_per_period_reports(base):
    counts = by_key(meals.meal_counts(base.meals).where("account_id = 1"), "meal")
    assert {k: v["meal_count"] for k, v in counts.items()} == {"breakfast": 2, "lunch": 1, "dinner": 1, "night_snack": 1}
    avg = by_key(meals.meal_avg(base.meals).where("account_id = 1"), "meal")
    assert avg["breakfast"]["avg_amount"] == pytest.approx(4.5)
    assert avg["dinner"]["avg_amount"] == 0.0
    att = by_key(meals.meal_attendance(base.meals).where("account_id = 1"), "meal")
    assert att["breakfast"]["span_days"] == 3
    assert att["breakfast"]["attendance_pct"] == pytest.approx(200 / 3)
    assert meals.meal_counts(base.meals).where("account_id = 2").count() == 0


def test_meal_time_profile_labels_round_half_to_even(base):
    profile = by_key(meals.meal_time_profile(base.meals).where("account_id = 1"), "meal")
    b = profile["breakfast"]
    assert b["first_minute"] == 390.0 and b["first_label"] == "06:30"
    assert b["last_label"] == "10:00"
    assert b["avg_first_label"] == "08:15"
    assert by_key(meals.meal_time_profile(base.meals).where("account_id = 3"), "meal")["lunch"]["first_minute"] is None


def test_yearly_records(base):
    rows = by_key(extremes.yearly_extremes(base.records).where("account_id = 1"), "item")
    assert rows["first_meal"]["time"] == "2025-03-03 06:30:00"
    assert rows["priciest_meal"]["amount"] == "22.30"
    assert rows["priciest_meal"]["location"] == "B餐厅"
    assert rows["latest_night_snack"]["location"] == "C餐厅"
    three = by_key(extremes.yearly_extremes(base.records).where("account_id = 3"), "item")
    assert three["latest_night_snack"]["amount"] == "no record"


def test_location_mix_folds_rare_places_into_other(base):
    ranked = places.rank_other_last(places.meal_location_mix(base.visits))
    rows = by_key(places.cumulative_visits(ranked).where("account_id = 3"), "location", "is_other")
    assert {k: (v["rank"], v["visits_before"], v["visits_through"]) for k, v in rows.items()} == {
        ("X", False): (1, 0, 3),
        ("other", False): (2, 3, 6),
        ("other", True): (3, 6, 8),
    }


def test_visit_ranking_breaks_ties_by_place(base):
    rows = by_key(places.location_visit_ranking(base.visits).where("account_id = 1"), "location")
    assert {k: (v["visit_count"], v["rank"]) for k, v in rows.items()} == {
        "A餐厅": (3, 1), "B餐厅": (1, 2), "C餐厅": (1, 3),
    }


def test_results_do_not_depend_on_partitioning(spark, base):
    shuffled = ReportBase(spark, "unused", clean=cleaning.clean_ledger(ledger(spark).repartition(7)))
    a = sorted(map(tuple, meals.meal_time_profile(base.meals).collect()))
    b = sorted(map(tuple, meals.meal_time_profile(shuffled.meals).collect()))
    assert a == b


def test_a_filter_on_a_parsed_time_reads_the_text_once_more_and_not_once_for_each_part(spark):
    from dinecard.functions.parsing import parse_txn_time

    texts = ["2025/3/1T8:05", " 2025-12-31 23:59:59\n", "2025-3-1", "2025-02-30", "2025-03-01 24:00", "2025-03-01 8:60", "2025-03-01 08:05:09.5", "12025-03-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(1)
    parsed = rows.select("text", parse_txn_time(F.col("text")).alias("time")).where("time is not null")
    assert [str(r["time"]) for r in parsed.collect()] == ["2025-03-01 08:05:00", "2025-12-31 23:59:59", "2025-03-01 00:00:00"]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 2 and "regexp_extract_all" not in plan


def plan_parts(df, capsys):
    """The physical plan's text above and below its first shuffle."""
    df.explain()
    return capsys.readouterr().out.split("Exchange", 1)


def test_rows_are_merged_after_they_are_dealt_out(spark, capsys):
    above, below = plan_parts(cleaning.ledger_transactions(ledger(spark)), capsys)
    assert "HashAggregate" in above and "Aggregate" not in below


def test_excluded_places_are_dropped_before_the_shuffle(spark, capsys):
    _, below = plan_parts(cleaning.clean_ledger(ledger(spark)), capsys)
    assert "Filter" in below


def test_other_years_are_dropped_before_the_shuffle(spark, scratch_dir, capsys):
    ledger(spark).write.parquet(f"{scratch_dir}/card_ledger.parquet")
    year = jobs.filter_year(spark, scratch_dir, 2024)
    assert [r.txn_id for r in year.collect()] == [11]
    _, below = plan_parts(year, capsys)
    assert "StringContains(txn_time,2024)" in below
